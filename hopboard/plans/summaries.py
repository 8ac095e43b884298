"""Page metrics from bounded-size sketches, for cases where exact state would grow with the audience."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hopboard.functions.clock import HOUR, floor_time, utc_date
from hopboard.operators.skew import lookup_join
from hopboard.operators.windows import user_sketch
from hopboard.plans.common import (
    WITH_VALID_VIEWS_SQL,
    read_valid_views,
    write_scratch_table,
)
from hopboard.plans.pages import period_starts_by_grain
from hopboard.storage import materialize

# Dimensions of the count-min sketch built per day and gender.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 2048
# Quantiles are exact for groups up to this size. For larger groups, the rank has a standard error of about 0.02%.
QUANTILE_SKETCH_SIZE = 6000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_hourly_summaries(views: DataFrame) -> DataFrame:
    """Aggregate view time and a mergeable ``audience`` sketch (a few kilobytes at most) per hour and page."""
    return views.groupBy(floor_time("ts", HOUR).alias("hour_start"), "pageid").agg(
        F.sum("viewtime").alias("total_viewtime"), user_sketch().alias("audience")
    )


def estimate_reach_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate hourly, daily and all-time reach per page using only :func:`build_hourly_summaries` output."""
    grains = [
        struct(lit(grain).alias("grain"), period_start.alias("period_start"))
        for grain, period_start in period_starts_by_grain(col("hour_start")).items()
    ]
    return (
        summaries.select("*", inline(array(*grains)))
        .groupBy("grain", "period_start", "pageid")
        .agg(
            F.sum("total_viewtime").alias("total_viewtime"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("approx_users"),
        )
    )


def _count_min_buckets() -> list[Column]:
    """Return the flattened index of the bucket a page hashes to in each row of the sketch."""
    return [
        pmod(xxhash64(lit(row), "pageid"), COUNT_MIN_WIDTH) + row * COUNT_MIN_WIDTH
        for row in range(COUNT_MIN_DEPTH)
    ]


def find_heavy_hitters(views: DataFrame, threshold_divisor: int = 100) -> DataFrame:
    """Return pages with at least ``1 / threshold_divisor`` of the positive view time for a day and gender.

    The first pass builds a count-min sketch per group. Counters never underestimate, so all of a heavy hitter's
    buckets meet the threshold, and each sketch row has at most ``threshold_divisor`` such buckets. The second
    pass aggregates only pages that pass this filter. There are no false negatives, and reported totals are exact.
    """
    group_cols = ["view_date", "gender"]
    positive_views = materialize(
        views.filter(col("viewtime") > 0).select(
            utc_date("ts").alias("view_date"), "gender", "pageid", "viewtime"
        )
    )
    meets_threshold = col("viewtime").cast("decimal(20, 0)") * threshold_divisor >= col(
        "group_viewtime"
    )
    first_row_viewtime = when(col("cell") < COUNT_MIN_WIDTH, col("viewtime"))
    heavy_buckets = materialize(
        positive_views.withColumn("cell", explode(array(*_count_min_buckets())))
        .groupBy(*group_cols, "cell")
        .agg(F.sum("viewtime").alias("viewtime"))
        .withColumn(
            "group_viewtime",
            F.sum(first_row_viewtime).over(Window.partitionBy(*group_cols)),
        )
        .filter(meets_threshold)
        .groupBy(*group_cols, "group_viewtime")
        .agg(collect_list("cell").alias("heavy_cells"))
    )
    return (
        lookup_join(positive_views, heavy_buckets, group_cols)
        .filter(
            reduce(
                and_,
                [
                    array_contains("heavy_cells", bucket)
                    for bucket in _count_min_buckets()
                ],
            )
        )
        .groupBy(*group_cols, "pageid", "group_viewtime")
        .agg(F.sum("viewtime").alias("viewtime"))
        .filter(meets_threshold)
        .select(
            *group_cols,
            "pageid",
            col("viewtime").alias("approx_viewtime"),
            "group_viewtime",
        )
    )


def estimate_viewtime_quantiles(views: DataFrame) -> DataFrame:
    """Count views and estimate view time ``QUANTILES`` per gender and page using a KLL sketch."""
    sketch = kll_sketch_agg_bigint("viewtime", QUANTILE_SKETCH_SIZE)
    quantile_values = kll_sketch_get_quantile_bigint(
        sketch, lit(list(QUANTILES.values()))
    )
    return views.groupBy("gender", "pageid").agg(
        count("*").alias("views"),
        *[quantile_values[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def reach_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly audience summaries, then estimate reach at every grain without rescanning the views."""
    return estimate_reach_from_summaries(
        write_scratch_table(
            build_hourly_summaries(read_valid_views(spark, data_dir)),
            "audience-summaries",
        )
    )


def heavy_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with at least 1% of a gender's daily view time, without aggregating every page."""
    return find_heavy_hitters(read_valid_views(spark, data_dir))


def viewtime_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail view time quantiles per gender and page, which are robust to outliers."""
    return estimate_viewtime_quantiles(read_valid_views(spark, data_dir))


HEAVY_HITTERS_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT ts::DATE AS view_date, gender, pageid, sum(viewtime)::BIGINT AS approx_viewtime,
       (sum(sum(viewtime)) OVER (PARTITION BY view_date, gender))::BIGINT AS group_viewtime
FROM kept WHERE viewtime > 0 GROUP BY 1, 2, 3 QUALIFY approx_viewtime::HUGEINT * 100 >= group_viewtime"""
