"""Batch jobs that compute leaderboards from the stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array, struct

from hopboard.functions.clock import DAY, HOUR, MINUTE
from hopboard.functions.keys import composite_key, key_head, message_key
from hopboard.operators.profiles import enrich, enrich_asof, build_profile_lookup
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    TOP,
    most_visited_pages,
    rank_pages,
    top_pages,
)
from hopboard.operators.windows import (
    HOPPING_MINUTE,
    HOURLY,
    DistinctMeasure,
    Hopping,
    compute_page_totals_by_partition,
    materialize_window_input,
    aggregate_windows,
)
from hopboard.plans.common import (
    WITH_VALID_VIEWS_ASOF_SQL,
    WITH_VALID_VIEWS_SQL,
    leaderboards_sql,
    hopping_windows_sql,
    read_valid_views,
)
from hopboard.session import small_tasks
from hopboard.sinks.folders import replace_output
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import materialize, create_scratch_path


def rebuild_leaderboards(
    views: DataFrame,
    changes: DataFrame,
    output_path: str,
    windows: Hopping = HOPPING_MINUTE,
    top: int = TOP,
    as_of: bool = False,
) -> DataFrame:
    """Overwrite the leaderboard table at ``output_path`` and return its rows.

    Views are joined to the user's latest profile or, with ``as_of``, to the profile in effect at event time.
    """
    enriched_views = (
        enrich_asof(views, changes)
        if as_of
        else enrich(views, build_profile_lookup(changes))
    )
    return replace_output(top_pages(enriched_views, windows, top), output_path)


def with_consumer_keys(leaderboards: DataFrame, zone: str) -> DataFrame:
    """Add the string keys used by consumers in time zone ``zone``. Two windows share a key when DST ends."""
    group_key = composite_key("gender", "pageid")
    return leaderboards.withColumns(
        {
            "message_key": message_key(zone),
            "group_key": group_key,
            "key_head": key_head(group_key),
        }
    )


def build_leaderboard_documents(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE, top: int = TOP
) -> DataFrame:
    """Build one row per leaderboard with its ordered ``entries`` and totals over all pages, ranked or not."""
    entry = struct("pageid", "total_viewtime", "unique_users").alias("entry")
    sum_cols = {"all_viewtime": col("viewtime")}
    views = materialize_window_input(views, windows)
    page_totals = compute_page_totals_by_partition(views, windows)
    ranked = rank_pages(page_totals, top).select(
        *LEADERBOARD_KEY, struct("rank", entry).alias("ranked")
    )
    window_totals = aggregate_windows(
        views, windows, ["gender"], sum_cols, DistinctMeasure("all_users", "userid")
    ).result()
    # unique_users is always positive. Referencing it selects the same columns as the ranking, so both share one shuffle.
    page_counts = page_totals.groupBy(*LEADERBOARD_KEY).agg(
        count_if(col("unique_users") > 0).alias("page_count")
    )
    return (
        ranked.unionByName(window_totals, allowMissingColumns=True)
        .unionByName(page_counts, allowMissingColumns=True)
        .groupBy("window_start", windows.end(), "gender")
        .agg(
            sort_array(collect_list("ranked"))["entry"].alias("entries"),
            *[
                F.max(name).alias(name)
                for name in ("page_count", "all_viewtime", "all_users")
            ],
        )
    )


def top_pages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages by view time per gender and hopping minute, using the latest profiles as on a cold start."""
    output_path = create_scratch_path(spark, "leaderboards")
    return rebuild_leaderboards(
        read_views(spark, data_dir), read_changes(spark, data_dir), output_path
    )


def top_pages_asof_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hopping-minute leaderboards using the profiles in effect at event time."""
    output_path = create_scratch_path(spark, "leaderboards")
    return rebuild_leaderboards(
        read_views(spark, data_dir),
        read_changes(spark, data_dir),
        output_path,
        as_of=True,
    )


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages by view time per gender, over 24-hour windows with a four-hour hop."""
    return top_pages(read_valid_views(spark, data_dir), Hopping(DAY, 4 * HOUR))


def top_pages_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages by view time per region and hour. Users with a null region form their own group."""
    leaderboards = top_pages(
        read_valid_views(spark, data_dir), HOURLY, segment="regionid"
    )
    return leaderboards.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def top_pages_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages by distinct users per gender, over one-hour windows with a one-minute hop."""
    return most_visited_pages(read_valid_views(spark, data_dir), Hopping(HOUR, MINUTE))


def top_pages_local_keys(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return the hopping-minute leaderboards, keyed by local time."""
    return with_consumer_keys(top_pages(read_valid_views(spark, data_dir)), zone)


def leaderboard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hopping-minute leaderboard as a single nested record for serving."""
    with small_tasks(spark):
        return materialize(
            build_leaderboard_documents(read_valid_views(spark, data_dir))
        )


TOP_PAGES_SQL = f"{WITH_VALID_VIEWS_SQL} {leaderboards_sql(hopping_windows_sql())}"

TOP_PAGES_ASOF_SQL = (
    f"{WITH_VALID_VIEWS_ASOF_SQL} {leaderboards_sql(hopping_windows_sql())}"
)

TOP_PAGES_DAILY_SQL = f"{WITH_VALID_VIEWS_SQL} {leaderboards_sql(hopping_windows_sql(size=DAY, hop=4 * HOUR))}"

TOP_PAGES_BY_REGION_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT window_start AS hour_start, regionid, pageid, total_viewtime, unique_users, rank
FROM ({leaderboards_sql(hopping_windows_sql(size=HOUR, hop=HOUR), "regionid")})"""

TOP_PAGES_BY_REACH_SQL = f"""{WITH_VALID_VIEWS_SQL}
{leaderboards_sql(hopping_windows_sql(size=HOUR, hop=MINUTE), order="unique_users DESC, total_viewtime DESC")}"""

TOP_PAGES_LOCAL_KEYS_SQL = f"""
SELECT *,
       strftime(timezone('Europe/Berlin', timezone('UTC', window_start)), '%Y-%m-%dT%H:%M:%S') || ':' || gender
         AS message_key,
       gender || ':' || pageid AS group_key,
       split_part(group_key, ':', 1) AS key_head
FROM ({TOP_PAGES_SQL})"""

LEADERBOARD_DOCUMENTS_SQL = f"""{WITH_VALID_VIEWS_SQL},
listed AS (
  SELECT window_start, gender, list(struct_pack(pageid, total_viewtime, unique_users) ORDER BY rank) AS entries
  FROM ({leaderboards_sql(hopping_windows_sql())}) GROUP BY ALL),
totals AS (
  SELECT window_start, window_end, gender, count(DISTINCT pageid) AS page_count,
         sum(viewtime)::BIGINT AS all_viewtime, count(DISTINCT userid) AS all_users
  FROM {hopping_windows_sql()} GROUP BY ALL)
SELECT window_start, window_end, gender, entries, page_count, all_viewtime, all_users
FROM totals JOIN listed USING (window_start, gender)"""
