"""Rebuild the log of buffered leaderboard emissions, as consumers receive it, from the stored logs.

The first view that updates an idle leaderboard sets a timer for its event time plus ``hold``. When stream
time reaches the timer, the full leaderboard is emitted and becomes idle, so later views trigger further
emissions. Instead of replaying views one at a time, the job assigns each update to an emission and ranks
all emissions at once.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from hopboard.functions.clock import add_seconds
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    ENTRY_KEY,
    TOP,
    leaderboard_order,
    top_k,
    top_k_at_each_step,
)
from hopboard.operators.skew import lookup_join
from hopboard.operators.stream_time import RETENTION, merge_copies, with_stream_time
from hopboard.operators.windows import (
    HOPPING_MINUTE,
    Hopping,
    apply_by_partition,
    explode_windows,
    explode_window_ranges,
    window_number,
    with_window_range,
)
from hopboard.plans.common import read_reusable_valid_views
from hopboard.session import small_tasks
from hopboard.sinks.folders import BatchLog
from hopboard.storage import materialize, create_scratch_path, temporary_steps

HOLD_SECONDS = 60


def _timers(updates: DataFrame) -> DataFrame:
    """Return each leaderboard's ``timers`` that did not fire immediately and so buffered later updates.

    Whether an update sets a timer depends on the previous timer. A timer that is already due buffers nothing,
    and of the rest only the first at each stream time can be set. Each iteration uses a grouped minimum to pick
    every leaderboard's earliest candidate as its next timer, then drops candidates that arrive while it is pending.
    """
    candidates = materialize(
        updates.filter(col("early") | (col("due") > col("time_before")))
        .groupBy(
            *LEADERBOARD_KEY, when(~col("early"), col("time_before")).alias("set_at")
        )
        .agg(
            F.min("log_offset").alias("log_offset"),
            min_by("due", "log_offset").alias("due"),
        )
    )
    fields = ["log_offset", "set_at", "due"]
    timer_dfs = []
    while not timer_dfs or not candidates.isEmpty():
        earliest_aggs = [min_by(name, "log_offset").alias(name) for name in fields]
        timer_dfs.append(
            materialize(candidates.groupBy(*LEADERBOARD_KEY).agg(*earliest_aggs))
        )
        joined = lookup_join(
            candidates,
            timer_dfs[-1].select(*LEADERBOARD_KEY, col("due").alias("idle_from")),
            LEADERBOARD_KEY,
        )
        candidates = materialize(joined.filter("set_at >= idle_from").drop("idle_from"))
    return (
        reduce(DataFrame.union, timer_dfs)
        .groupBy(*LEADERBOARD_KEY)
        .agg(collect_list(struct(*fields)).alias("timers"))
    )


def _number_late_updates(updates: DataFrame) -> DataFrame:
    """Assign each update not flagged ``early`` the number of the first ``emission`` that includes it."""
    late_updates = updates.filter(~col("early"))
    has_pending_timer = exists(
        "timers",
        lambda timer: (timer["log_offset"] < col("log_offset"))
        & (col("time_before") < timer["due"]),
    )
    follows_early_updates = exists(
        "timers", lambda timer: timer["set_at"].isNull()
    ).eqNullSafe(True)
    flagged_updates = lookup_join(
        late_updates, _timers(updates), LEADERBOARD_KEY, "left"
    ).select(
        *ENTRY_KEY,
        "userid",
        "viewtime",
        "log_offset",
        (~has_pending_timer.eqNullSafe(True)).cast("long").alias("starts"),
        follows_early_updates.cast("long").alias("early_emissions"),
    )
    numbered_updates = SkewAwareWindow(
        late_updates, LEADERBOARD_KEY, ["log_offset"]
    ).running_sums(flagged_updates, started=col("starts"))
    emission = col("early_emissions") + col("started")
    return numbered_updates.select(
        *ENTRY_KEY, "userid", "viewtime", emission.alias("emission")
    )


def _build_emission_ranges(
    views: DataFrame, windows: Hopping, hold: int, retention: int
) -> DataFrame:
    """Return the views with the window ranges that accept them and the first ``emission`` to include them in each."""
    # No timer can fire before window_start + hold, so earlier updates belong to emission 1.
    is_early = isnull("time_before") | (
        col("time_before") < add_seconds("window_start", hold)
    )
    updates = (
        explode_windows(views, windows)
        .filter(col("stream_time") < add_seconds("window_start", retention))
        .withColumns({"early": is_early, "due": add_seconds("ts", hold)})
    )
    window_index = window_number("window_start", windows)
    late_ranges = materialize(_number_late_updates(updates)).withColumns(
        {"first_window": window_index, "last_window": window_index}
    )
    late_cutoff = greatest(
        add_seconds("time_before", -hold), add_seconds("stream_time", -retention)
    )
    early_ranges = with_window_range(views, windows, late_cutoff).withColumn(
        "emission", lit(1)
    )
    columns = [
        "first_window",
        "last_window",
        "gender",
        "pageid",
        "userid",
        "viewtime",
        "emission",
    ]
    return early_ranges.select(*columns).union(late_ranges.select(*columns))


def _build_page_versions(ranges: DataFrame, windows: Hopping) -> DataFrame:
    """Compute each page's running totals at every ``emission`` that updates it, with the ``next_emission`` to do so.

    Pages in the first emission also get ``least_viewtime``, their minimum total view time across all emissions.
    """
    entry_key = [*ENTRY_KEY, "part"]

    def compute_versions(partitioned_ranges: DataFrame, hot: bool) -> DataFrame:
        visits = updates = explode_window_ranges(partitioned_ranges, windows)
        if hot:
            visits = updates.groupBy(*entry_key, "userid", "emission").agg(
                F.sum("viewtime").alias("viewtime")
            )
            visits = updates = materialize(visits)
        visits = SkewAwareWindow(
            updates, [*entry_key, "userid"], ["emission"], hot
        ).preceding(visits, seen=(F.max, lit(True)))
        deltas = visits.groupBy(*entry_key, "emission").agg(
            F.sum("viewtime").alias("viewtime"),
            count_if(isnull("seen")).alias("new_users"),
        )
        entry_window = SkewAwareWindow(updates, entry_key, ["emission"], hot)
        totals = entry_window.running_sums(
            deltas, total_viewtime=col("viewtime"), unique_users=col("new_users")
        )
        following_aggs = {
            "next_emission": (F.min, col("emission")),
            "least_later": (F.min, col("total_viewtime")),
        }
        min_viewtime = when(
            col("emission") == 1, least("total_viewtime", "least_later")
        ).alias("least_viewtime")
        measures = [
            "emission",
            "next_emission",
            "total_viewtime",
            "unique_users",
            min_viewtime,
        ]
        return entry_window.following(totals, **following_aggs).select(
            *ENTRY_KEY, *measures
        )

    return apply_by_partition(ranges, windows, compute_versions, windows.overlap)


def _filter_rank_candidates(versions: DataFrame, top: int) -> DataFrame:
    """Return the page versions that may rank, each with its valid range of steps (zero-based emission indexes).

    If ``top`` pages never fall below some view time, any version below that lower bound can be pruned.
    """
    first_emission = versions.filter("emission = 1").select(
        *LEADERBOARD_KEY, col("least_viewtime").alias("floor")
    )
    lower_bounds = top_k(first_emission, LEADERBOARD_KEY, [desc("floor")], top).filter(
        col("rank") == top
    )
    leaderboard_stats = materialize(
        versions.unionByName(lower_bounds, allowMissingColumns=True)
        .groupBy(*LEADERBOARD_KEY)
        .agg(F.max("emission").alias("emissions"), F.max("floor").alias("floor"))
    )
    step_cols = {
        "first_step": col("emission") - 1,
        "end_step": coalesce(col("next_emission") - 1, "emissions"),
    }
    return (
        lookup_join(versions, leaderboard_stats, LEADERBOARD_KEY)
        .filter(isnull("floor") | (col("total_viewtime") >= col("floor")))
        .withColumns(step_cols)
        .select(*ENTRY_KEY, "total_viewtime", "unique_users", *step_cols)
    )


def compute_buffered_emissions(
    views: DataFrame,
    windows: Hopping = HOPPING_MINUTE,
    top: int = TOP,
    hold: int = HOLD_SECONDS,
    retention: int = RETENTION,
) -> DataFrame:
    """Compute all leaderboard emissions for the enriched ``views``, numbered from 1 per window and gender."""
    with small_tasks(views.sparkSession):
        with temporary_steps() as materialize_result:
            views_with_stream_time = materialize(
                with_stream_time(merge_copies(views), views)
            )
            versions = materialize(
                _build_page_versions(
                    _build_emission_ranges(
                        views_with_stream_time, windows, hold, retention
                    ),
                    windows,
                )
            )
            candidates = materialize_result(_filter_rank_candidates(versions, top))
        max_emissions = candidates.agg(F.max("end_step")).first()[0] or 1
        ranked = top_k_at_each_step(
            candidates, LEADERBOARD_KEY, leaderboard_order(), top, max_emissions
        )
    return ranked.select(
        *LEADERBOARD_KEY,
        (col("step") + 1).alias("emission"),
        "pageid",
        "total_viewtime",
        "unique_users",
        "rank",
    )


def top_pages_emission_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of leaderboards buffered for one minute of stream time and re-emitted after late views."""
    log = BatchLog(spark, create_scratch_path(spark, "emissions"))
    return log.append(
        compute_buffered_emissions(
            read_reusable_valid_views(spark, data_dir, "received_at")
        )
    )
