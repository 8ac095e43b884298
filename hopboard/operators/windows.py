"""Aggregations over hopping event-time windows, for batch and for append-mode streams.

Grouping by a sliding window duplicates every row once per window before the shuffle. Here, several
consecutive windows form a *bundle* and are aggregated together, one column per window. A row is duplicated
only once per bundle: fewer than two times instead of six for the hopping minute. Shuffle size and streaming
state shrink by the same factor, and bundles are unpivoted into windows after aggregation.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)

from hopboard.functions.clock import DAY, HOUR, MINUTE, add_seconds, floor_time
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.skew import repartition_and_apply
from hopboard.operators.stream_time import merge_copies
from hopboard.storage import materialize

# Larger bundles would disable whole-stage code generation for the aggregation.
MAX_BUNDLE_SIZE = 20
# 4,096 registers give a standard error of about 1.6%.
HLL_PRECISION_BITS = 12
# Time bucket size in window lengths. About one in this many views is also copied to the previous bucket.
TIME_BUCKET_LENGTH = 5
# Number of page hash buckets per time bucket.
PAGE_BUCKETS = 16

# Spark's watermark starts at the epoch and drops events at or before it, such as views from a reset clock.
# Streams therefore set the watermark on a copy of the event time, shifted forward by this many seconds.
WATERMARK_COLUMN = "stream_clock"
WATERMARK_SHIFT = 10_000 * 365 * DAY

# By default Spark rejects chained aggregations in update mode, as they can double count. Increments are safe to sum.
CHAINED_UPDATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


@dataclass(frozen=True)
class Hopping:
    """Windows of ``size`` seconds, end exclusive, that start every ``hop`` seconds from the epoch.

    ``bundle`` is the number of windows aggregated together, by default those that overlap. In a stream
    they all close when the last one does: once a minute for the default windows. Set it to 1 to
    close and emit a window after every hop, at the cost of more state.
    """

    size: int = MINUTE
    hop: int = 10
    bundle: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.hop <= self.size:
            raise ValueError("the hop must be positive and no longer than the window")
        if self.bundle is not None and self.bundle < 1:
            raise ValueError("a bundle holds at least one window")

    @property
    def offsets(self) -> range:
        """The start offset of each window in a bundle, in seconds from the bundle start."""
        bundle_size = self.bundle or min(self.overlap, MAX_BUNDLE_SIZE)
        return range(0, bundle_size * self.hop, self.hop)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a given timestamp."""
        return math.ceil(self.size / self.hop)

    def end(self) -> Column:
        """Return the ``window_end`` column, derived from ``window_start``."""
        return add_seconds("window_start", self.size).alias("window_end")


HOPPING_MINUTE = Hopping()
MINUTELY = Hopping(MINUTE, MINUTE)
HOURLY = Hopping(HOUR, HOUR)
DAILY = Hopping(DAY, DAY)


def watermarked(df: DataFrame, allowed_lateness: int) -> DataFrame:
    """Add a watermark that closes windows once ``ts`` is ``allowed_lateness`` seconds past their end."""
    days, seconds = divmod(allowed_lateness, DAY)
    shifted = df.withColumn(WATERMARK_COLUMN, add_seconds("ts", WATERMARK_SHIFT))
    return shifted.withWatermark(WATERMARK_COLUMN, f"{days} days {seconds} seconds")


def explode_windows(df: DataFrame, windows: Hopping) -> DataFrame:
    """Explode each row into one row per window that contains it, adding the :func:`window_keys` columns."""
    time_col, shift = (
        (WATERMARK_COLUMN, WATERMARK_SHIFT)
        if WATERMARK_COLUMN in df.columns
        else ("ts", 0)
    )
    window = F.window(
        time_col,
        *[
            f"{seconds} seconds"
            for seconds in (windows.size, windows.hop, shift % windows.hop)
        ],
    )
    exploded = df.select(window, "*").withColumn(
        "window_start", add_seconds("window.start", -shift)
    )
    return exploded.select(*window_keys(df), *df.columns)


def window_keys(df: DataFrame) -> list[str]:
    """Return the window grouping columns. A stream also needs the column that carries its watermark."""
    return ["window", "window_start"] if df.isStreaming else ["window_start"]


def _explode_bundles(
    df: DataFrame, windows: Hopping, closed_until: str | None = None
) -> tuple[DataFrame, dict[int, Column]]:
    """Explode rows into their bundles, and return them with a window membership predicate for each offset.

    A bundle is itself a longer hopping window, so ``window_start`` is the start of its first window.
    """
    latest_start = unix_seconds("ts")
    lower_bound = latest_start - windows.size
    if closed_until:
        lower_bound = greatest(lower_bound, unix_seconds(closed_until))
    bundle_start = unix_seconds("window_start")
    bundled = explode_windows(
        df, Hopping(windows.offsets[-1] + windows.size, windows.offsets.stop)
    ).withColumns(
        {"_after": lower_bound - bundle_start, "_up_to": latest_start - bundle_start}
    )
    return bundled, {
        offset: F.expr(f"_after < {offset} AND {offset} <= _up_to")
        for offset in windows.offsets
    }


def _unpivot_bundles(
    bundles: DataFrame, windows: Hopping, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot the ``<measure>_<offset>`` columns into one row per window whose first measure is not null."""
    fields = {
        offset: ", ".join(f"{name}_{offset} AS {name}" for name in measures)
        for offset in windows.offsets
    }
    window_structs = [
        F.expr(f"struct({offset} AS offset, {fields[offset]})") for offset in fields
    ]
    return (
        bundles.select("window_start", *keys, inline(array(*window_structs)))
        .filter(isnotnull(measures[0]))
        .withColumn("window_start", add_seconds("window_start", col("offset")))
        .select("window_start", windows.end(), *keys, *measures)
    )


def materialize_window_input(
    views: DataFrame, windows: Hopping, *extra_columns: str
) -> DataFrame:
    """Materialize the enriched view columns needed for aggregation, flooring ``ts`` as far as the windows allow."""
    floored_ts = floor_time("ts", math.gcd(windows.size, windows.hop)).alias("ts")
    return materialize(
        views.select(
            floored_ts, "gender", "pageid", "userid", "viewtime", *extra_columns
        )
    )


def window_number(timestamp: Column | str, windows: Hopping) -> Column:
    """Return the number of hops from the epoch to the last window that starts at or before ``timestamp``."""
    return floor(unix_seconds(timestamp) / windows.hop)


def with_window_range(
    df: DataFrame, windows: Hopping, closed_until: Column | None = None
) -> DataFrame:
    """Replace ``ts`` with the numbers of the ``first_window`` and the ``last_window`` that contain it.

    Windows that start at or before ``closed_until`` are excluded. Rows with no remaining window are dropped.
    """
    lower_bound = add_seconds("ts", -windows.size)
    if closed_until is not None:
        lower_bound = greatest(lower_bound, closed_until)
    bounds = {
        "first_window": window_number(lower_bound, windows) + 1,
        "last_window": window_number("ts", windows),
    }
    return df.withColumns(bounds).filter("first_window <= last_window").drop("ts")


def _split_ranges_into_blocks(ranges: DataFrame, block_size: int) -> DataFrame:
    """Emit one row per ``block`` of ``block_size`` windows that a range overlaps, clipping the range to that block."""
    blocks = sequence(
        *[floor(col(name) / block_size) for name in ("first_window", "last_window")]
    )
    block_start = col("block") * block_size
    clipped_bounds = {
        "first_window": greatest("first_window", block_start),
        "last_window": least("last_window", block_start + block_size - 1),
    }
    return ranges.withColumn("block", explode(blocks)).withColumns(clipped_bounds)


def explode_window_ranges(
    ranges: DataFrame, windows: Hopping, block_size: int = 1
) -> DataFrame:
    """Explode each range into one row per window, or per ``block_size`` windows, adding ``window_start``."""
    window_start = timestamp_seconds(col("block") * (block_size * windows.hop))
    return _split_ranges_into_blocks(ranges, block_size).withColumn(
        "window_start", window_start
    )


def _explode_range_bundles(
    ranges: DataFrame, windows: Hopping
) -> tuple[DataFrame, dict[int, Column]]:
    """Like :func:`_explode_bundles`, for :func:`with_window_range` output. Unlike ``F.window``, preserves partitioning."""
    bundle_size = len(windows.offsets)
    window_numbers = {
        offset: f"block * {bundle_size} + {offset // windows.hop}"
        for offset in windows.offsets
    }
    in_window = {
        offset: F.expr(f"first_window <= {n} AND {n} <= last_window")
        for offset, n in window_numbers.items()
    }
    return explode_window_ranges(ranges, windows, bundle_size), in_window


def apply_by_partition(
    ranges: DataFrame,
    windows: Hopping,
    transform: Callable[[DataFrame, bool], DataFrame],
    fan_out: float,
) -> DataFrame:
    """Apply ``transform`` to the output of :func:`with_window_range` using :func:`repartition_and_apply`.

    ``transform`` must group by window, gender, page and ``part``, which combines a time bucket and a page hash bucket.
    A view is then shuffled little more than once on average, however many windows contain it.
    """
    partition_key = col("block") * PAGE_BUCKETS + pmod(xxhash64("pageid"), PAGE_BUCKETS)
    bucketed = (
        _split_ranges_into_blocks(ranges, TIME_BUCKET_LENGTH * windows.overlap)
        .withColumn("part", partition_key)
        .drop("block")
    )
    return repartition_and_apply(bucketed, ["part", "gender"], transform, fan_out)


class TwoPhaseAggregation(NamedTuple):
    """A window aggregation in two phases: ``partials`` per bundle, and a function that finalizes them.

    Only the first phase is stateful in a stream. A bundle's partials are all emitted in the same
    micro-batch, so ``complete`` can run on that batch as ordinary batch code.
    """

    partials: DataFrame
    complete: Callable[[DataFrame], DataFrame]

    def result(self) -> DataFrame:
        return self.complete(self.partials)


class DistinctMeasure(NamedTuple):
    """Defines the output column ``name`` as the aggregate ``tally`` over the distinct non-null values of ``column``."""

    name: str
    column: str
    tally: Callable[[Column], Column] = count


UNIQUE_USERS = DistinctMeasure("unique_users", "userid")


def aggregate_windows(
    df: DataFrame,
    windows: Hopping,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    distinct: DistinctMeasure | None = None,
    closed_until: str | None = None,
) -> TwoPhaseAggregation:
    """Sum named expressions per window and ``keys``. Rows in which the first of ``sums`` is null are not counted.

    ``distinct`` values are found by grouping twice rather than by collecting sets, so high-cardinality groups are
    spread over all tasks and state rows stay a fixed size. ``closed_until`` names a timestamp column:
    a row is excluded from windows that start at or before it.
    """
    return _aggregate_bundles(
        *_explode_bundles(df, windows, closed_until), windows, keys, sums, distinct
    )


def _aggregate_bundles(
    bundled: DataFrame,
    in_window: dict[int, Column],
    windows: Hopping,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    distinct: DistinctMeasure | None,
) -> TwoPhaseAggregation:
    sum_inputs = {
        f"{name}_{offset}": when(in_window[offset], value)
        for name, value in sums.items()
        for offset in in_window
    }
    grouped = bundled.groupBy(
        *window_keys(bundled), *keys, *([distinct.column] if distinct else [])
    )
    partials = grouped.agg(
        *[F.sum(value).alias(name) for name, value in sum_inputs.items()]
    )
    first_measure = next(iter(sums))

    def finalize(bundles: DataFrame) -> DataFrame:
        if distinct is None:
            return _unpivot_bundles(bundles, windows, keys, list(sums))
        distinct_values = {
            offset: F.expr(f"nvl2({first_measure}_{offset}, {distinct.column}, null)")
            for offset in in_window
        }
        distinct_aggs = [
            distinct.tally(value).alias(f"{distinct.name}_{offset}")
            for offset, value in distinct_values.items()
        ]
        totals = bundles.groupBy("window_start", *keys).agg(
            *[F.sum(name).alias(name) for name in sum_inputs], *distinct_aggs
        )
        return _unpivot_bundles(totals, windows, keys, [*sums, distinct.name])

    return TwoPhaseAggregation(partials, finalize)


def exact_page_aggregation(
    views: DataFrame,
    windows: Hopping = HOPPING_MINUTE,
    segment: str = "gender",
    closed_until: str | None = None,
) -> TwoPhaseAggregation:
    """Aggregate enriched views into ``total_viewtime`` and exact ``unique_users`` per window, segment and page."""
    sums = {"total_viewtime": col("viewtime")}
    return aggregate_windows(
        views, windows, [segment, "pageid"], sums, UNIQUE_USERS, closed_until
    )


def page_stats(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE, segment: str = "gender"
) -> DataFrame:
    """Return the final result of :func:`exact_page_aggregation`."""
    return exact_page_aggregation(views, windows, segment).result()


def compute_page_totals(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE, closed_until: str | None = None
) -> DataFrame:
    """Compute :func:`page_stats` without the distinct user count, which saves a shuffle."""
    sums = {"total_viewtime": col("viewtime")}
    return aggregate_windows(
        views, windows, ["gender", "pageid"], sums, closed_until=closed_until
    ).result()


def compute_page_totals_by_partition(
    views: DataFrame, windows: Hopping, user_measure: DistinctMeasure = UNIQUE_USERS
) -> DataFrame:
    """Compute ``total_viewtime`` and ``user_measure`` of materialized views per window, gender and page, in one shuffle."""
    keys = ["part", "gender", "pageid"]
    sums = {"total_viewtime": col("viewtime")}

    def compute_totals(partitioned: DataFrame, is_skewed: bool) -> DataFrame:
        return (
            _aggregate_bundles(
                *_explode_range_bundles(partitioned, windows),
                windows,
                keys,
                sums,
                user_measure,
            )
            .result()
            .drop("part")
        )

    return apply_by_partition(
        with_window_range(views, windows),
        windows,
        compute_totals,
        1 + (windows.overlap - 1) / len(windows.offsets),
    )


def compute_page_stat_ranges(views: DataFrame, windows: Hopping) -> DataFrame:
    """Compute :func:`page_stats` of materialized views, with one row per window range ``[first_step, end_step)``.

    Each view emits a positive delta at its first window and a negative delta after its last. Its user is counted only
    from where their previous view's range ends. The cost does not depend on how many windows overlap.
    """
    page_keys = ["pageid", "gender"]
    range_start = col("first_window")
    range_end = col("last_window") + 1
    ranges = with_window_range(views, windows)
    user_window = SkewAwareWindow(
        ranges, ["userid", *page_keys], ["last_window", "first_window"]
    )
    deltas = [
        struct(
            step.alias("first_step"),
            lit(viewtime_delta).alias("viewtime"),
            lit(user_delta).alias("users"),
        )
        for step, viewtime_delta, user_delta in [
            (range_start, col("viewtime"), 0),
            (greatest(range_start, "counted_until"), 0, 1),
            (range_end, -col("viewtime"), -1),
        ]
    ]
    # A page has at most one row per window here, regardless of its traffic.
    page_window = Window.partitionBy(*page_keys).orderBy("first_step")
    window_exprs = {
        "total_viewtime": F.sum("viewtime"),
        "unique_users": F.sum("users"),
        "end_step": lead("first_step"),
    }
    return (
        user_window.preceding(ranges, counted_until=(F.max, range_end))
        .select(*page_keys, inline(array(*deltas)))
        .groupBy(*page_keys, "first_step")
        .agg(F.sum("viewtime").alias("viewtime"), F.sum("users").alias("users"))
        .select(
            *page_keys,
            "first_step",
            *[
                expr.over(page_window).alias(name)
                for name, expr in window_exprs.items()
            ],
        )
        .filter("unique_users > 0")
    )


def compute_running_page_stats(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE
) -> DataFrame:
    """Compute cumulative :func:`page_stats` as of each ``log_offset``, for the windows and page it updates."""
    page_keys = ["window_start", "part", "gender", "pageid"]

    def compute_running_totals(partitioned: DataFrame, is_skewed: bool) -> DataFrame:
        sample_source, in_window = _explode_range_bundles(partitioned, windows)
        df, _ = _explode_range_bundles(
            merge_copies(partitioned, ["part", "first_window", "last_window"]), windows
        )
        seen_aggs = {
            f"seen_{offset}": (F.max, in_window[offset]) for offset in in_window
        }
        df = SkewAwareWindow(
            sample_source, [*page_keys, "userid"], ["log_offset"], is_skewed
        ).preceding(df, **seen_aggs)
        increments = {}
        for offset, condition in in_window.items():
            increments[f"total_viewtime_{offset}"] = when(condition, col("viewtime"))
            increments[f"unique_users_{offset}"] = (
                condition & ~col(f"seen_{offset}").eqNullSafe(True)
            ).cast("long")
        df = SkewAwareWindow(
            sample_source, page_keys, ["log_offset"], is_skewed
        ).running_sums(materialize(df) if is_skewed else df, **increments)
        return _unpivot_bundles(
            df,
            windows,
            ["log_offset", "gender", "pageid"],
            ["total_viewtime", "unique_users"],
        )

    ranges = with_window_range(
        materialize_window_input(views, windows, "log_offset"), windows
    )
    return apply_by_partition(
        ranges, windows, compute_running_totals, windows.overlap / 2
    )


def _flag_new_users(
    bundled: DataFrame,
    in_window: dict[int, Column],
    page_keys: Sequence[str],
    batch_time: Column,
) -> DataFrame:
    """Return one row per bundle, page and user in the micro-batch, with a ``new_<offset>`` flag for each window.

    A user is new to a window if all their views in it are from this batch. That holds even if the clock moves backwards.
    """
    batch_times = {
        offset: when(condition, col("batch_time"))
        for offset, condition in in_window.items()
    }
    single_batch_aggs = [
        when(F.min(ts) == F.max(ts), F.min(ts)).alias(f"batch_{offset}")
        for offset, ts in batch_times.items()
    ]
    visits = bundled.groupBy(*page_keys, "userid").agg(*single_batch_aggs)
    return visits.select(
        *page_keys,
        *[
            (col(f"batch_{offset}") == batch_time).alias(f"new_{offset}")
            for offset in in_window
        ],
    )


def stream_page_stat_updates(
    views: DataFrame, windows: Hopping, closed_until: str | None = None
) -> DataFrame:
    """Stream :func:`page_stats` in update mode, emitting the windows and pages that each micro-batch changes.

    The totals keep one state row per bundle and page. A separate row per bundle, page and user identifies new users,
    so no state row grows with a page's user count. Start the stream with ``CHAINED_UPDATE_SETTINGS``.
    """
    bundled, in_window = _explode_bundles(views, windows, closed_until)
    keys = ["gender", "pageid"]
    batch_time = unix_millis(current_timestamp())
    page_keys = [*window_keys(bundled), *keys]
    bundled = bundled.withColumn("batch_time", batch_time)
    measures = {
        "total_viewtime": lambda offset: F.sum(
            when(in_window[offset], col("viewtime"))
        ),
        "unique_users": lambda offset: count_if(f"new_{offset}"),
        "changed_at": lambda offset: F.max(when(in_window[offset], col("batch_time"))),
    }
    bundles = (
        bundled.unionByName(
            _flag_new_users(bundled, in_window, page_keys, batch_time),
            allowMissingColumns=True,
        )
        .groupBy(*page_keys)
        .agg(
            *[
                measure(offset).alias(f"{name}_{offset}")
                for name, measure in measures.items()
                for offset in in_window
            ]
        )
    )
    stats = _unpivot_bundles(bundles, windows, keys, list(measures))
    return stats.filter(col("changed_at") >= batch_time).drop("changed_at")


def user_sketch(condition: Column | None = None) -> Column:
    """Aggregate ``userid`` into a HyperLogLog sketch. IDs are hashed first because sketches ignore empty strings."""
    user_hash = xxhash64("userid")
    return hll_sketch_agg(
        user_hash if condition is None else when(condition, user_hash),
        HLL_PRECISION_BITS,
    )


def approx_page_aggregation(
    views: DataFrame, windows: Hopping = HOPPING_MINUTE
) -> TwoPhaseAggregation:
    """Aggregate exact ``total_viewtime``, and estimate ``approx_users`` with a bounded-size HyperLogLog sketch."""
    bundled, in_window = _explode_bundles(views, windows)
    keys = ["gender", "pageid"]
    bundles = bundled.groupBy(*window_keys(bundled), *keys).agg(
        *[
            F.sum(when(in_window[offset], col("viewtime"))).alias(
                f"total_viewtime_{offset}"
            )
            for offset in in_window
        ],
        *[
            hll_sketch_estimate(user_sketch(in_window[offset])).alias(
                f"approx_users_{offset}"
            )
            for offset in in_window
        ],
    )
    return TwoPhaseAggregation(
        bundles,
        lambda partials: _unpivot_bundles(
            partials, windows, keys, ["total_viewtime", "approx_users"]
        ),
    )
