"""Jobs that enrich views with user profiles and report on dropped views and profile drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from hopboard.functions.clock import HOUR, floor_time, utc_date
from hopboard.operators.profiles import (
    filter_valid_views,
    enrich_asof,
    is_complete_profile,
    get_latest_changes,
    lookup_key,
    build_profile_lookup,
    with_effective_change,
)
from hopboard.operators.skew import lookup_join
from hopboard.plans.common import (
    LOGS_SQL,
    WITH_VALID_VIEWS_ASOF_SQL,
    WITH_VALID_VIEWS_SQL,
    change_lookup_sql,
    read_valid_views,
    write_scratch_table,
)
from hopboard.schemas import ENRICHED_VIEW_SCHEMA
from hopboard.sources.logs import read_changes, read_views


def summarize_join_outcomes(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate views, accounts and view time per hour and join ``outcome`` (``kept`` or the drop reason)."""
    profile = col("profile")
    profile_status = when(profile.isNull(), "deleted_user").when(
        is_complete_profile(profile), "kept"
    )
    accounts = get_latest_changes(
        changes.select("record_key", "log_offset", "profile")
    ).select(
        col("record_key").alias("lookup_key"),
        profile_status.otherwise("incomplete_profile").alias("standing"),
    )
    invalid_reason = when(isnull("pageid"), "no_pageid").when(
        isnull("viewtime"), "no_viewtime"
    )
    # Pre-aggregate per account to shrink the join and replace the distinct count with a plain count.
    account_totals = views.groupBy(
        floor_time("ts", HOUR).alias("hour_start"),
        lookup_key(),
        invalid_reason.alias("defect"),
    ).agg(count("*").alias("views"), F.sum("viewtime").alias("viewtime"))
    return (
        lookup_join(account_totals, accounts, ["lookup_key"], "left")
        .groupBy(
            "hour_start",
            coalesce("defect", "standing", lit("unknown_user")).alias("outcome"),
        )
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("lookup_keys"),
            coalesce(F.sum("viewtime"), lit(0)).alias("total_viewtime"),
        )
    )


def _view_aggregates() -> list[Column]:
    return [
        F.sum("views").alias("views"),
        F.sum("total_viewtime").alias("total_viewtime"),
    ]


def compute_gender_drift(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate daily views by the account's gender at event time and its current gender."""
    asof_profile = col("change.profile")
    account_totals = (
        with_effective_change(
            filter_valid_views(views).select(
                "lookup_key", "log_offset", "ts", "viewtime"
            ),
            changes,
        )
        .withColumns({"views": lit(1), "total_viewtime": col("viewtime")})
        .groupBy(
            "lookup_key",
            utc_date("ts").alias("view_date"),
            when(is_complete_profile(asof_profile), asof_profile["gender"]).alias(
                "gender_then"
            ),
        )
        .agg(*_view_aggregates())
    )
    current_genders = build_profile_lookup(changes).select(
        "lookup_key", col("gender").alias("gender_now")
    )
    drift = lookup_join(
        account_totals,
        current_genders,
        ["lookup_key"],
        "left",
        typical_facts=views.select(lookup_key()),
    )
    return drift.groupBy("view_date", "gender_then", "gender_now").agg(
        *_view_aggregates()
    )


def enrich_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid view with the gender and user id from its account's latest profile."""
    return write_scratch_table(
        read_valid_views(spark, data_dir).select(
            "log_offset", *ENRICHED_VIEW_SCHEMA.names
        ),
        "enriched-views",
    )


def enrich_views_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid view to the profile in effect at its event time."""
    views = enrich_asof(read_views(spark, data_dir), read_changes(spark, data_dir))
    return views.select("log_offset", *ENRICHED_VIEW_SCHEMA.names, "change_offset")


def dropped_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the views dropped by the profile join, per hour and reason."""
    return summarize_join_outcomes(
        read_views(spark, data_dir), read_changes(spark, data_dir)
    )


def profile_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much view time a cold-start replay attributes to a gender other than the one at event time."""
    return compute_gender_drift(
        read_views(spark, data_dir), read_changes(spark, data_dir)
    )


ENRICHED_VIEWS_SQL = f"{WITH_VALID_VIEWS_SQL} SELECT log_offset, ts, gender, pageid, viewtime, userid FROM kept"

ENRICHED_VIEWS_ASOF_SQL = f"""{WITH_VALID_VIEWS_ASOF_SQL}
SELECT log_offset, ts, gender, pageid, viewtime, userid, change_offset FROM kept"""

DROPPED_VIEWS_SQL = f"""WITH {LOGS_SQL}
SELECT date_trunc('hour', v.ts) AS hour_start,
       CASE WHEN v.pageid IS NULL THEN 'no_pageid'
            WHEN v.viewtime IS NULL THEN 'no_viewtime'
            WHEN u.record_key IS NULL THEN 'unknown_user'
            WHEN u.profile IS NULL THEN 'deleted_user'
            WHEN u.profile.gender IS NULL OR u.profile.userid IS NULL THEN 'incomplete_profile'
            ELSE 'kept' END AS outcome,
       count(*) AS views, count(DISTINCT lookup_key) AS lookup_keys,
       coalesce(sum(viewtime), 0)::BIGINT AS total_viewtime
FROM views v LEFT JOIN latest u ON u.record_key = v.lookup_key GROUP BY ALL"""

PROFILE_DRIFT_SQL = f"""WITH {LOGS_SQL},
matched AS (
  SELECT *, {change_lookup_sql("c.ts <= v.ts", "c.ts DESC, c.log_offset DESC")} AS change_offset
  FROM views v WHERE pageid IS NOT NULL AND viewtime IS NOT NULL)
SELECT v.ts::DATE AS view_date,
       CASE WHEN earlier.profile.userid IS NOT NULL THEN earlier.profile.gender END AS gender_then,
       CASE WHEN newest.profile.userid IS NOT NULL THEN newest.profile.gender END AS gender_now,
       count(*) AS views, sum(viewtime)::BIGINT AS total_viewtime
FROM matched v
LEFT JOIN changes earlier ON earlier.log_offset = v.change_offset
LEFT JOIN latest newest ON newest.record_key = v.lookup_key
GROUP BY ALL"""
