"""Shared I/O helpers and SQL fragments for the jobs.

A function that takes ``(spark, data_dir)`` runs a job with its default settings on the logs in that directory.
Anything it writes goes to a new directory under the cluster's checkpoint root.
"""

from pyspark.sql import DataFrame, SparkSession

from hopboard.operators.profiles import enrich, build_profile_lookup
from hopboard.operators.skew import fits_broadcast
from hopboard.sinks.folders import replace_output
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import materialize, create_scratch_path


def read_valid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid views in ``data_dir``, enriched with each user's latest profile."""
    return enrich(
        read_views(spark, data_dir), build_profile_lookup(read_changes(spark, data_dir))
    )


def read_reusable_valid_views(
    spark: SparkSession, data_dir: str, *drop_columns: str
) -> DataFrame:
    """Like :func:`read_valid_views`, but materialized for multi-pass jobs unless the join is a cheap broadcast.

    Drops ``regionid`` and any ``drop_columns``.
    """
    profiles = build_profile_lookup(read_changes(spark, data_dir))
    views = enrich(read_views(spark, data_dir), profiles).drop(
        "regionid", *drop_columns
    )
    return views if fits_broadcast(profiles) else materialize(views)


def write_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a new scratch directory and read it back."""
    return replace_output(df, create_scratch_path(df.sparkSession, name))


# CTEs for the logs with timezone-naive UTC timestamps, and for the latest change per key.
LOGS_SQL = """
views AS (
  SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at),
         coalesce(userid, '') AS lookup_key
  FROM pageviews),
changes AS (
  SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
  FROM user_changes WHERE record_key IS NOT NULL),
latest AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1)"""


def change_lookup_sql(predicate: str, order: str = "c.log_offset DESC") -> str:
    """Build a subquery for the offset of the first change ``c``, by ``order``, that matches view ``v`` and ``predicate``."""
    return f"""(SELECT c.log_offset FROM changes c
         WHERE c.record_key = v.lookup_key AND {predicate} ORDER BY {order} LIMIT 1)"""


def valid_views_sql(predicate: str = "true", order: str = "c.log_offset DESC") -> str:
    """Build a query for the valid views, each joined to the change that :func:`change_lookup_sql` selects."""
    return f"""
  SELECT v.log_offset, v.ts, v.received_at, u.profile.gender, u.profile.regionid, v.pageid, v.viewtime,
         u.profile.userid, v.change_offset
  FROM (SELECT *, {change_lookup_sql(predicate, order)} AS change_offset FROM views v) v
  JOIN changes u ON u.log_offset = v.change_offset
  WHERE u.profile.gender IS NOT NULL AND u.profile.userid IS NOT NULL
    AND v.pageid IS NOT NULL AND v.viewtime IS NOT NULL"""


def hopping_windows_sql(source: str = "kept", size: int = 60, hop: int = 10) -> str:
    """Build a subquery that repeats each row of ``source`` once per window that contains it."""
    return f"""(
  SELECT *, time_bucket(to_seconds({hop}), ts, TIMESTAMP '1970-01-01') - to_seconds(back) AS window_start,
         window_start + to_seconds({size}) AS window_end
  FROM (SELECT *, unnest(range(0, {size}, {hop})) AS back FROM {source}))"""


def stats_sql(windowed_source: str, segment: str = "gender") -> str:
    """Build a query for the total view time and distinct users per window, segment and page."""
    return f"""
  SELECT window_start, window_end, {segment}, pageid,
         sum(viewtime)::BIGINT AS total_viewtime, count(DISTINCT userid) AS unique_users
  FROM {windowed_source} GROUP BY ALL"""


def leaderboards_sql(
    windowed_source: str, segment: str = "gender", order: str = "total_viewtime DESC"
) -> str:
    """Build a query for the top ten pages per window and segment."""
    return f"""
  SELECT *, row_number() OVER (PARTITION BY window_start, {segment} ORDER BY {order}, pageid) AS rank
  FROM ({stats_sql(windowed_source, segment)}) QUALIFY rank <= 10"""


WITH_VALID_VIEWS_SQL = f"WITH {LOGS_SQL},\nkept AS ({valid_views_sql()})"
WITH_VALID_VIEWS_ASOF_SQL = f"WITH {LOGS_SQL},\nkept AS ({valid_views_sql('c.ts <= v.ts', 'c.ts DESC, c.log_offset DESC')})"
