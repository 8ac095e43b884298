"""Exact hourly, daily and all-time audience metrics per page."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
)

from hopboard.functions.clock import DAY, HOUR, floor_time
from hopboard.operators.skew import lookup_join
from hopboard.plans.common import WITH_VALID_VIEWS_SQL, read_valid_views
from hopboard.session import small_tasks
from hopboard.storage import materialize


def period_starts_by_grain(hour: Column) -> dict[str, Column]:
    """Map each reporting grain to the start of the period containing ``hour`` (null for all time)."""
    return {
        "hour": hour,
        "day": floor_time(hour, DAY),
        "all": lit(None).cast("timestamp"),
    }


def _aggregate_hourly_visits(views: DataFrame) -> DataFrame:
    """Pre-aggregate by user, page, gender and hour so hot users or pages cannot skew downstream windows."""
    return views.groupBy(
        "gender", "pageid", "userid", floor_time("ts", HOUR).alias("hour_start")
    ).agg(count("*").alias("views"), F.sum("viewtime").alias("total_viewtime"))


def compute_stats_rollup(views: DataFrame) -> DataFrame:
    """Roll up views, view time and distinct users per page and grain, by gender and overall (null gender).

    Each user is counted on their first visit of each period. This makes distinct counts additive, so the six
    rollup levels are derived from hourly page aggregates rather than from six copies of the visits.
    """
    hour = col("hour_start")
    visits = _aggregate_hourly_visits(views)
    new_user_aggs, rollup_levels = [], []
    for scope, keys in {"overall": [], "gender": ["gender"]}.items():
        user_window = Window.partitionBy("pageid", "userid", *keys).orderBy(hour)
        visits = visits.withColumn(f"last_{scope}", lag(hour).over(user_window))
        previous_visit = col(f"last_{scope}")
        for grain, period_start in period_starts_by_grain(hour).items():
            is_first_visit = previous_visit.isNull() | (
                period_starts_by_grain(previous_visit)[grain] != period_start
            )
            new_user_aggs.append(count_if(is_first_visit).alias(f"new_{scope}_{grain}"))
            rollup_levels.append(
                struct(
                    lit(grain).alias("grain"),
                    period_start.alias("period_start"),
                    (col("gender") if keys else lit(None).cast("string")).alias(
                        "gender"
                    ),
                    col(f"new_{scope}_{grain}").alias("unique_users"),
                )
            )
    sum_aggs = [F.sum(name).alias(name) for name in ("views", "total_viewtime")]
    return (
        visits.groupBy(hour, "gender", "pageid")
        .agg(*sum_aggs, *new_user_aggs)
        .select("pageid", "views", "total_viewtime", inline(array(*rollup_levels)))
        .groupBy("grain", "period_start", "gender", "pageid")
        .agg(*sum_aggs, F.sum("unique_users").alias("unique_users"))
    )


def compute_gender_affinity(views: DataFrame) -> DataFrame:
    """Compute each gender's share of a page's views and its ``lift`` over that gender's site-wide share."""
    count_aggs = count("*").alias("views"), count_distinct("userid").alias(
        "unique_users"
    )
    with small_tasks(views.sparkSession):
        page_counts = materialize(views.groupBy("gender", "pageid").agg(*count_aggs))
    site_share = (col("views") / page_counts.agg(F.sum("views")).scalar()).alias(
        "site_share"
    )
    site_shares = (
        page_counts.groupBy("gender")
        .agg(F.sum("views").alias("views"))
        .select("gender", site_share)
    )
    return (
        lookup_join(page_counts, site_shares, ["gender"])
        .withColumn(
            "gender_share",
            col("views") / F.sum("views").over(Window.partitionBy("pageid")),
        )
        .withColumn("lift", col("gender_share") / col("site_share"))
        .drop("site_share")
    )


def compute_cumulative_reach(views: DataFrame) -> DataFrame:
    """Count distinct, new and cumulative users per gender, page and hour."""
    first_hour = F.min("hour_start").over(
        Window.partitionBy("gender", "pageid", "userid")
    )
    cumulative_window = Window.partitionBy("gender", "pageid").orderBy("hour_start")
    return (
        _aggregate_hourly_visits(views)
        .withColumn("is_new", col("hour_start") == first_hour)
        .groupBy("gender", "pageid", "hour_start")
        .agg(count("*").alias("unique_users"), count_if("is_new").alias("new_users"))
        .withColumn("cumulative_users", F.sum("new_users").over(cumulative_window))
    )


def page_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly, daily and all-time page statistics with exact distinct user counts at every level."""
    return compute_stats_rollup(read_valid_views(spark, data_dir))


def page_gender_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's affinity for each page, relative to the overall audience."""
    return compute_gender_affinity(read_valid_views(spark, data_dir))


def page_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's cumulative reach by gender and hour."""
    return compute_cumulative_reach(read_valid_views(spark, data_dir))


STATS_ROLLUP_SQL = f"""{WITH_VALID_VIEWS_SQL},
periods AS (
  SELECT 'hour' AS grain, date_trunc('hour', ts) AS period_start, * FROM kept
  UNION ALL SELECT 'day', date_trunc('day', ts), * FROM kept
  UNION ALL SELECT 'all', NULL, * FROM kept)
SELECT grain, period_start, gender, pageid,
       count(*) AS views, sum(viewtime)::BIGINT AS total_viewtime, count(DISTINCT userid) AS unique_users
FROM periods GROUP BY grain, period_start, pageid, ROLLUP (gender)"""

GENDER_AFFINITY_SQL = f"""{WITH_VALID_VIEWS_SQL},
pages AS (SELECT gender, pageid, count(*) AS views, count(DISTINCT userid) AS unique_users FROM kept GROUP BY ALL)
SELECT *, p.views / sum(p.views) OVER (PARTITION BY pageid) AS gender_share,
       gender_share / (sum(p.views) OVER (PARTITION BY gender) / sum(p.views) OVER ()) AS lift
FROM pages p"""

CUMULATIVE_REACH_SQL = f"""{WITH_VALID_VIEWS_SQL},
hourly AS (
  SELECT gender, pageid, date_trunc('hour', ts) AS hour_start, count(DISTINCT userid) AS unique_users,
         count(DISTINCT userid) FILTER (ts = first_ts) AS new_users
  FROM (SELECT *, min(ts) OVER (PARTITION BY gender, pageid, userid) AS first_ts FROM kept) GROUP BY ALL)
SELECT *, (sum(new_users) OVER (PARTITION BY gender, pageid ORDER BY hour_start))::BIGINT AS cumulative_users
FROM hourly"""
