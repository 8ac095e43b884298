"""Top-k per group, and the page leaderboard built on it."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)

from hopboard.functions.clock import add_seconds, floor_time
from hopboard.operators.skew import repartition_and_apply, lookup_join
from hopboard.operators.windows import (
    WATERMARK_SHIFT,
    HOPPING_MINUTE,
    Hopping,
    explode_windows,
    compute_page_stat_ranges,
    page_stats,
    compute_page_totals_by_partition,
    materialize_window_input,
)
from hopboard.session import small_tasks, task_count
from hopboard.storage import materialize

TOP = 10
LEADERBOARD_KEY = ["window_start", "gender"]
ENTRY_KEY = [*LEADERBOARD_KEY, "pageid"]
# Must be a power of two. Wider blocks of steps are split across tasks before they are exploded.
STEPS_PER_ROW = 16384


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group under a total ``order``, with a 1-based ``rank``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, so no task receives all of a
    large group. That optimization is disabled for very large ``k``, where a salted partial top-k replaces it.
    """
    if k < 1:
        raise ValueError("a ranking holds at least one row")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("rank", row_number).filter(col("rank") <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = rank_and_limit(
            rows, *group_cols, pmod(xxhash64(*rows.columns), task_count(spark))
        )
    return rank_and_limit(rows, *group_cols).withColumn(
        "rank", col("rank").cast("long")
    )


def top_k_at_each_step(
    versions: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    max_steps: int,
) -> DataFrame:
    """Return the top ``k`` rows per group at every ``step``, given rows that are valid for a range of steps.

    A row is valid from ``first_step`` (inclusive) to ``end_step`` (exclusive), spanning at most ``max_steps``.
    Exploding each row to all its steps would be quadratic. As in a segment tree, ranges are split into
    aligned blocks whose widths are powers of two. A row outside a block's top ``k`` cannot rank at any step
    in that block, so only the top rows of each block are exploded: ``k`` per step and width.
    They are exploded and ranked after the last shuffle.
    """
    columns = [
        name for name in versions.columns if name not in ("first_step", "end_step")
    ]
    low = expr("(first_step + width - 1) div width")
    high = expr("end_step div width")
    boundary_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    blocks = (
        versions.withColumn(
            "bit", expr("explode(sequence(0, length(bin(end_step - first_step)) - 1))")
        )
        .withColumn("width", expr("shiftleft(1L, bit)"))
        .filter(low < high)
        .select(*columns, "width", explode(boundary_blocks).alias("block"))
        .filter(col("block").isNotNull())
    )
    candidates = top_k(blocks, [*group_cols, "width", "block"], order, k).withColumn(
        "step", col("block") * col("width")
    )

    step = col("step")
    if max_steps > STEPS_PER_ROW:
        chunk_starts = explode(
            sequence(step, step + col("width") - 1, lit(STEPS_PER_ROW))
        )
        candidates = candidates.withColumn("step", chunk_starts).withColumn(
            "width", least("width", lit(STEPS_PER_ROW))
        )
    candidates = materialize(candidates.select(*columns, "step", "width"))

    def rank_steps(blocks: DataFrame, is_hot: bool) -> DataFrame:
        each_step = explode(sequence(step, step + col("width") - 1)).alias("step")
        exploded = blocks.select(*columns, "stretch", each_step)
        return top_k(exploded, [*group_cols, "step", "stretch"], order, k).drop(
            "stretch"
        )

    chunked = candidates.withColumn("stretch", floor(step / STEPS_PER_ROW))
    return repartition_and_apply(
        chunked,
        [*group_cols, "stretch"],
        rank_steps,
        candidates.agg(avg("width")).first()[0] or 1,
    )


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: total view time descending, with ties broken by page id."""
    return [desc("total_viewtime"), asc("pageid")]


def rank_pages(stats: DataFrame, top: int = TOP, segment: str = "gender") -> DataFrame:
    """Keep the ``top`` pages by total view time in each window and segment."""
    return top_k(stats, ["window_start", segment], leaderboard_order(), top)


def top_pages(
    views: DataFrame,
    windows: Hopping = HOPPING_MINUTE,
    top: int = TOP,
    segment: str = "gender",
) -> DataFrame:
    """Build leaderboards from enriched views: the top pages by view time per window and segment, with user counts."""
    return rank_pages(page_stats(views, windows, segment), top, segment)


def most_visited_pages(views: DataFrame, windows: Hopping, top: int = TOP) -> DataFrame:
    """Return the top pages by distinct users per window and gender. Optimized for heavily overlapping windows."""
    with small_tasks(views.sparkSession):
        stat_ranges = compute_page_stat_ranges(
            materialize_window_input(views, windows), windows
        )
        # Shift the window indices: they are negative before 1970, and steps must be non-negative.
        stat_ranges = stat_ranges.withColumns(
            {name: col(name) + WATERMARK_SHIFT for name in ("first_step", "end_step")}
        )
        order = [desc("unique_users"), *leaderboard_order()]
        ranked = top_k_at_each_step(
            stat_ranges, ["gender"], order, top, windows.overlap
        )
    ranked = ranked.withColumn(
        "window_start", timestamp_seconds((col("step") - WATERMARK_SHIFT) * windows.hop)
    )
    return ranked.select(
        "window_start",
        windows.end(),
        "gender",
        "pageid",
        "total_viewtime",
        "unique_users",
        "rank",
    )


def get_affected_leaderboards(views: DataFrame, windows: Hopping) -> DataFrame:
    """Return the ``window_start`` and ``gender`` of every leaderboard that enriched ``views`` contribute to."""
    time_buckets = views.select(
        floor_time("ts", math.gcd(windows.size, windows.hop)).alias("ts"), "gender"
    ).distinct()
    return explode_windows(time_buckets, windows).select(*LEADERBOARD_KEY).distinct()


def rerank(
    views: DataFrame, leaderboard_keys: DataFrame, windows: Hopping, top: int = TOP
) -> DataFrame:
    """Recompute :func:`top_pages` for ``leaderboard_keys`` only. Unrelated views are dropped before any shuffle."""
    step = math.gcd(windows.size, windows.hop)
    offsets = leaderboard_keys.select(
        "*", explode(sequence(lit(0), lit(windows.size - 1), lit(step))).alias("offset")
    )
    time_buckets = offsets.select(
        add_seconds("window_start", col("offset")).alias("ts"), "gender"
    ).distinct()
    matched_views = lookup_join(
        views.withColumn("ts", floor_time("ts", step)), time_buckets, ["ts", "gender"]
    )
    ranked = rank_pages(
        compute_page_totals_by_partition(
            materialize_window_input(matched_views, windows), windows
        ),
        top,
    )
    return ranked.join(leaderboard_keys, LEADERBOARD_KEY, "left_semi").select(
        *ranked.columns
    )


def diff_leaderboards(
    leaderboards: dict[str, DataFrame], fields: dict[str, str]
) -> DataFrame:
    """Return the entries that differ between two sets of leaderboards.

    For each label in ``leaderboards`` and each ``suffix: column`` in ``fields``, the output has a column
    ``<label>_<suffix>``, which is null when the page is missing from that leaderboard.
    """
    left, right = (
        df.select(
            *ENTRY_KEY,
            *[
                col(column).alias(f"{label}_{suffix}")
                for suffix, column in fields.items()
            ],
        )
        for label, df in leaderboards.items()
    )
    before, after = (
        array(*[f"{label}_{suffix}" for suffix in fields]) for label in leaderboards
    )
    return left.join(right, ENTRY_KEY, "full").filter(before != after)
