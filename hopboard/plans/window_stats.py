"""Windowed aggregates underlying the leaderboards: site traffic, audiences and the update changelog."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    collect_list,
    lit,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
)

from hopboard.operators.windows import (
    HOPPING_MINUTE,
    DistinctMeasure,
    Hopping,
    page_stats,
    compute_page_totals_by_partition,
    compute_running_page_stats,
    materialize_window_input,
    aggregate_windows,
)
from hopboard.plans.common import (
    LOGS_SQL,
    WITH_VALID_VIEWS_SQL,
    hopping_windows_sql,
    read_valid_views,
    stats_sql,
    write_scratch_table,
)
from hopboard.session import small_tasks
from hopboard.sources.logs import read_views


def compute_site_traffic(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE
) -> DataFrame:
    """Compute views, view time, distinct users and distinct pages per window from the raw log."""
    count = {"views": lit(1)}
    viewtime = {"total_viewtime": coalesce("viewtime", lit(0))}
    traffic = aggregate_windows(
        views, windows, [], count | viewtime, DistinctMeasure("unique_users", "userid")
    ).result()
    page_counts = aggregate_windows(
        views, windows, [], count, DistinctMeasure("unique_pages", "pageid")
    ).result()
    return traffic.join(
        page_counts.select("window_start", "unique_pages"), "window_start"
    )


def build_audience_records(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE
) -> DataFrame:
    """Aggregate ``total_viewtime`` and ``users`` (a map of user ID to true) per window, gender and page.

    Each record necessarily contains its full user set. Views are first reduced to one row per user, and
    window bundling is disabled, so row size is bounded by a single audience rather than by view volume.
    """
    users_measure = DistinctMeasure("users", "userid", collect_list)
    records = compute_page_totals_by_partition(
        materialize_window_input(views, windows),
        replace(windows, bundle=1),
        users_measure,
    )
    user_ids = sort_array("users")
    return records.withColumn(
        "users", map_from_arrays(user_ids, array_repeat(lit(True), size("users")))
    )


def window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide traffic per one-minute hopping window, before any join."""
    return compute_site_traffic(read_views(spark, data_dir))


def window_page_stats_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-compute view time and distinct users per one-minute hopping window, gender and page, ranked or not."""
    return page_stats(read_valid_views(spark, data_dir))


def window_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audience records and return them with ``users`` as a sorted array."""
    with small_tasks(spark):
        records = write_scratch_table(
            build_audience_records(read_valid_views(spark, data_dir)), "audiences"
        )
    return records.withColumn("users", map_keys("users"))


def window_stats_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of the one-minute hopping window aggregates, with their values after each view."""
    return compute_running_page_stats(read_valid_views(spark, data_dir)).select(
        "log_offset",
        "window_start",
        "window_end",
        "gender",
        "pageid",
        "total_viewtime",
        "unique_users",
    )


SITE_TRAFFIC_SQL = f"""WITH {LOGS_SQL}
SELECT window_start, window_end, count(*) AS views, coalesce(sum(viewtime), 0)::BIGINT AS total_viewtime,
       count(DISTINCT userid) AS unique_users, count(DISTINCT pageid) AS unique_pages
FROM {hopping_windows_sql("views")} GROUP BY ALL"""

PAGE_STATS_SQL = f"{WITH_VALID_VIEWS_SQL} {stats_sql(hopping_windows_sql())}"

USER_SETS_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT window_start, window_end, gender, pageid,
       sum(viewtime)::BIGINT AS total_viewtime, list_sort(list(DISTINCT userid)) AS users
FROM {hopping_windows_sql()} GROUP BY ALL"""

STATS_UPDATES_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT DISTINCT log_offset, window_start, window_end, gender, pageid,
       (sum(viewtime) OVER so_far)::BIGINT AS total_viewtime, count(DISTINCT userid) OVER so_far AS unique_users
FROM {hopping_windows_sql()}
WINDOW so_far AS (PARTITION BY window_start, gender, pageid ORDER BY log_offset)"""
