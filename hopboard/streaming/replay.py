"""Replay a stored view log through a streaming job without dropping any view as late.

The log is replayed in arrival order over several batches, regardless of its size. The watermark delay is
the maximum lateness found in the log, so the job's state is bounded by the windows that can still change.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, unix_seconds

from hopboard.operators.profiles import enrich_stream
from hopboard.sources.backlog import (
    Backlog,
    compute_slice_boundaries,
    find_offsets_for_times,
    estimate_slice_count,
)
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import create_scratch_path
from hopboard.streaming.job import StreamJob, StreamOptions

Job = TypeVar("Job", bound=StreamJob)
JobFactory = Callable[[DataFrame, str, StreamOptions], Job]

QUIET_OPTIONS = StreamOptions()
CONSOLE_OPTIONS = StreamOptions(console_rows=20)


def with_view_enrichment(
    job_factory: JobFactory[Job], data_dir: str
) -> JobFactory[Job]:
    """Wrap ``job_factory`` so that its input views are first joined to the user table in ``data_dir``."""

    def create_enriched_job(
        views: DataFrame, job_dir: str, options: StreamOptions
    ) -> Job:
        spark = views.sparkSession
        return job_factory(
            enrich_stream(
                views, read_changes(spark, data_dir), read_views(spark, data_dir)
            ),
            job_dir,
            options,
        )

    return create_enriched_job


def with_sufficient_lateness(
    options: StreamOptions, max_lateness: int
) -> StreamOptions:
    """Return options that allow the log's measured ``max_lateness`` and disable the late view side output."""
    return replace(options, lateness=max_lateness, keep_late_views=False)


def replay_by_offset(
    spark: SparkSession,
    data_dir: str,
    job_factory: JobFactory[Job],
    options: StreamOptions = QUIET_OPTIONS,
    keyed: bool = False,
) -> Job:
    """Replay all views in offset order, including late ones. Record keys are retained only if ``keyed``."""
    views = read_views(spark, data_dir)
    backlog = Backlog.by_offset(views if keyed else views.drop("record_key"))
    job = job_factory(
        backlog.stream(),
        create_scratch_path(spark, "replay"),
        with_sufficient_lateness(options, backlog.lateness()),
    )
    job.replay(backlog)
    return job


def replay_by_arrival(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., Job]
) -> Job:
    """Replay the view log and the changelog together in arrival order, for jobs that consume both."""
    logs = (read_views(spark, data_dir), read_changes(spark, data_dir))
    arrival_time = unix_micros("received_at")
    boundaries = compute_slice_boundaries(
        logs[0], arrival_time, estimate_slice_count(logs[0])
    )
    views, changes = (Backlog(log, arrival_time, boundaries) for log in logs)
    # In arrival order, lateness is bounded by the difference between the longest and shortest delivery delays.
    delay = unix_seconds("received_at") - unix_seconds("ts")
    max_lateness = 2 + (logs[0].agg(F.max(delay) - F.min(delay)).first()[0] or 0)
    job = job_factory(
        views.stream(),
        changes.stream(),
        create_scratch_path(spark, "replay"),
        with_sufficient_lateness(QUIET_OPTIONS, max_lateness),
    )
    job.replay(views, changes)
    return job


def replay_both_by_offset(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., Job]
) -> Job:
    """Like :func:`replay_by_arrival`, but in offset order. Passes the maximum arrival-time lateness to the job."""
    logs = read_views(spark, data_dir), read_changes(spark, data_dir)
    time_boundaries = compute_slice_boundaries(
        logs[0], unix_micros("received_at"), estimate_slice_count(logs[0])
    )
    views, changes = (
        Backlog(log, col("log_offset"), find_offsets_for_times(log, time_boundaries))
        for log in logs
    )
    arrival_lateness = max(
        views.lateness("received_at"), changes.lateness("received_at")
    )
    job = job_factory(
        views.stream(),
        changes.stream(),
        create_scratch_path(spark, "replay"),
        CONSOLE_OPTIONS,
        arrival_lateness,
    )
    job.replay(views, changes)
    return job
