"""Reports on the impact of late-arriving views, for choosing a window grace period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    unix_seconds,
    when,
)

from hopboard.functions.clock import add_seconds, floor_time
from hopboard.operators.ranking import TOP, diff_leaderboards, rank_pages
from hopboard.operators.stream_time import with_stream_time
from hopboard.operators.windows import HOPPING_MINUTE, Hopping, compute_page_totals
from hopboard.plans.common import (
    LOGS_SQL,
    WITH_VALID_VIEWS_SQL,
    leaderboards_sql,
    hopping_windows_sql,
    read_reusable_valid_views,
)
from hopboard.sources.logs import read_views

# Candidate grace periods. The last one keeps a one-minute window open until a day after its start.
GRACE_SECONDS = (0, 10, 60, 600, 3600, 21600, 86340)


def count_late_drops_by_grace(
    views: DataFrame,
    grace_periods: Sequence[int] = GRACE_SECONDS,
    windows: Hopping = HOPPING_MINUTE,
) -> DataFrame:
    """Count the views that would be dropped from some or all of their windows, per producer node and grace period.

    A window drops a view once stream time has reached the window's end plus the grace period.
    """
    windows_per_view, remainder = divmod(windows.size, windows.hop)
    if remainder:
        raise ValueError("the window must be a whole number of hops")
    view_counts = views.groupBy("log_offset", "ts", "record_key").agg(
        count("*").alias("views")
    )
    lag = unix_seconds("stream_time") - unix_seconds(floor_time("ts", windows.hop))
    # A view's windows end one, two, ... hops after the start of its own hop.
    closed_windows = floor((col("lag") - col("grace_seconds")) / windows.hop)
    drops_per_view = least(greatest(closed_windows, lit(0)), lit(windows_per_view))
    view_count = col("views")
    return (
        with_stream_time(view_counts, views)
        .groupBy("record_key", lag.alias("lag"))
        .agg(F.sum(view_count).alias("views"))
        .withColumn(
            "grace_seconds", explode(lit(list(grace_periods)).cast("array<bigint>"))
        )
        .groupBy("record_key", "grace_seconds")
        .agg(
            F.sum(view_count).alias("views"),
            F.sum(view_count * drops_per_view).alias("refused_pairs"),
            F.sum(
                when(drops_per_view == windows_per_view, view_count).otherwise(0)
            ).alias("lost_views"),
            F.sum(
                when(
                    drops_per_view.between(1, windows_per_view - 1), view_count
                ).otherwise(0)
            ).alias("partly_lost_views"),
        )
    )


def compute_late_corrections(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE, top: int = TOP
) -> DataFrame:
    """Return the entries that differ between each leaderboard at window end and after all views have arrived."""
    views_with_cutoff = views.withColumn(
        "closed_until", add_seconds("received_at", -windows.size)
    )
    leaderboards = {
        "first": rank_pages(
            compute_page_totals(views_with_cutoff, windows, "closed_until"), top
        ),
        "final": rank_pages(compute_page_totals(views, windows), top),
    }
    corrections = diff_leaderboards(
        leaderboards, {"rank": "rank", "viewtime": "total_viewtime"}
    )
    return corrections.select("window_start", windows.end(), *corrections.columns[1:])


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many views per producer node would be dropped under each candidate grace period."""
    return count_late_drops_by_grace(read_views(spark, data_dir))


def leaderboard_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hopping-minute leaderboard entries changed by late views."""
    return compute_late_corrections(read_reusable_valid_views(spark, data_dir))


LATENESS_SQL = f"""WITH {LOGS_SQL},
timed AS (
  SELECT record_key, ts, max(ts) OVER (ORDER BY log_offset) AS stream_time, row_number() OVER () AS view_id
  FROM views),
judged AS (
  SELECT record_key, view_id, grace_seconds,
         count(*) FILTER (window_end + to_seconds(grace_seconds) <= stream_time) AS refusals
  FROM (SELECT *, unnest({list(GRACE_SECONDS)})::BIGINT AS grace_seconds FROM {hopping_windows_sql("timed")})
  GROUP BY ALL)
SELECT record_key, grace_seconds, count(*) AS views, sum(refusals)::BIGINT AS refused_pairs,
       count(*) FILTER (refusals = 6) AS lost_views, count(*) FILTER (refusals BETWEEN 1 AND 5) AS partly_lost_views
FROM judged GROUP BY ALL"""

LATE_CORRECTIONS_SQL = f"""{WITH_VALID_VIEWS_SQL},
punctual AS (SELECT * FROM {hopping_windows_sql()} WHERE received_at < window_end),
a AS ({leaderboards_sql("punctual")}),
b AS ({leaderboards_sql(hopping_windows_sql())})
SELECT window_start, window_end, gender, pageid, a.rank AS first_rank, a.total_viewtime AS first_viewtime,
       b.rank AS final_rank, b.total_viewtime AS final_viewtime
FROM a FULL JOIN b USING (window_start, window_end, gender, pageid)
WHERE (a.rank, a.total_viewtime) IS DISTINCT FROM (b.rank, b.total_viewtime)"""
