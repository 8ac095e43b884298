"""Account retention by daily signup cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    timestamp_millis,
)

from hopboard.functions.clock import utc_date
from hopboard.operators.profiles import get_latest_changes, lookup_key
from hopboard.plans.common import LOGS_SQL
from hopboard.sinks.tables import collect_distinct_dates
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import materialize

# The start of the year 10000, in epoch milliseconds.
TIMESTAMP_LIMIT_MILLIS = 253_402_300_800_000


def compute_cohort_retention(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the active share of each cohort's non-deleted accounts, for each date with views from signup onward."""
    register_time = col("profile.registertime")
    accounts = materialize(
        get_latest_changes(changes.select("record_key", "log_offset", "profile"))
        .filter((register_time > 0) & (register_time < TIMESTAMP_LIMIT_MILLIS))
        .select(
            col("record_key").alias("lookup_key"),
            utc_date(timestamp_millis(register_time)).alias("signup_date"),
        )
    )
    # An account has at most one row per date here, so the join key is not skewed.
    visits = materialize(
        views.select(lookup_key(), utc_date("ts").alias("view_date")).distinct()
    )
    active_counts = (
        visits.join(accounts, "lookup_key").groupBy("signup_date", "view_date").count()
    )
    view_dates = lit(collect_distinct_dates(visits, col("view_date"))).cast(
        "array<date>"
    )
    active_accounts = coalesce("count", lit(0))
    return (
        accounts.groupBy("signup_date")
        .agg(count("*").alias("accounts"))
        .withColumn(
            "view_date",
            explode(F.filter(view_dates, lambda day: day >= col("signup_date"))),
        )
        .join(active_counts, ["signup_date", "view_date"], "left")
        .select(
            "signup_date",
            "view_date",
            datediff("view_date", "signup_date")
            .cast("long")
            .alias("days_since_signup"),
            "accounts",
            active_accounts.alias("active_accounts"),
            (active_accounts / col("accounts")).alias("retention"),
        )
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into cohorts by signup date, and report the share of each cohort that is active on each day."""
    return compute_cohort_retention(
        read_views(spark, data_dir), read_changes(spark, data_dir)
    )


COHORT_RETENTION_SQL = f"""WITH {LOGS_SQL},
members AS (
  SELECT record_key AS lookup_key, DATE '1970-01-01' + (profile.registertime // 86400000)::INT AS signup_date
  FROM latest WHERE profile.registertime > 0 AND profile.registertime < {TIMESTAMP_LIMIT_MILLIS}),
visits AS (SELECT DISTINCT lookup_key, ts::DATE AS view_date, true AS active FROM views)
SELECT signup_date, view_date, view_date - signup_date AS days_since_signup, count(*) AS accounts,
       count(active) AS active_accounts, active_accounts / accounts AS retention
FROM members JOIN (SELECT DISTINCT view_date FROM visits) ON view_date >= signup_date
LEFT JOIN visits USING (lookup_key, view_date)
GROUP BY signup_date, view_date"""
