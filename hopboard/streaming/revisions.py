"""Streaming results that are published immediately and revised as more page views arrive."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hopboard.functions.clock import utc_date
from hopboard.operators.membership import KeyFilter
from hopboard.operators.ranking import LEADERBOARD_KEY, ENTRY_KEY, rank_pages
from hopboard.operators.windows import CHAINED_UPDATE_SETTINGS, stream_page_stat_updates
from hopboard.plans.window_stats import PAGE_STATS_SQL
from hopboard.session import SHUFFLE_CLEANUP_SETTINGS
from hopboard.sinks.tables import MergeKey, Table
from hopboard.storage import cached
from hopboard.streaming.job import BatchSink, StreamJob, StreamOptions
from hopboard.streaming.publishing import Pace, Publisher, ranking_table, read_boards
from hopboard.streaming.replay import (
    CONSOLE_OPTIONS,
    with_view_enrichment,
    replay_by_offset,
)

STATS_STAGE = "stats"
# The stage has two state stores per partition, and by default each buffers up to 2 x 64 MB of writes off-heap.
WRITE_BUFFER = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
WRITE_BUFFER_MB = "16"


def add_stats_stage(
    job: StreamJob,
    views: DataFrame,
    forward: BatchSink | None = None,
    closed_until: str | None = None,
) -> Table:
    """Aggregate enriched ``views``, upsert each micro-batch's changes into ``page_stats`` and forward them."""
    table = Table(
        job.spark,
        f"{job.home}/page_stats",
        utc_date("window_start"),
        MergeKey(ENTRY_KEY),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_stats = table.upsert(
            batch_df.withColumn("revision", lit(batch_id).cast("long")), batch_id
        )
        job.echo(updated_stats)
        if forward:
            forward(updated_stats, batch_id)
        table.vacuum()

    stats = stream_page_stat_updates(
        job.with_watermark(views), job.options.windows, closed_until
    )
    job.add_stage(STATS_STAGE, stats, upsert_batch, "update")
    buffer_mb = job.spark.conf.get(WRITE_BUFFER, WRITE_BUFFER_MB)
    job.configure(
        STATS_STAGE,
        {
            **CHAINED_UPDATE_SETTINGS,
            **SHUFFLE_CLEANUP_SETTINGS,
            WRITE_BUFFER: buffer_mb,
        },
    )
    return table


class RevisionStage:
    """Re-ranks each updated window and gender, using the batch ID as ``revision``, and publishes at the given ``pace``.

    Rankings are normally computed incrementally from the previous ranking and the updated pages. An unchanged
    page can only enter the top N when negative view time drops a ranked page to or below the cutoff; only
    those rankings are recomputed from the totals of all their pages.
    """

    def __init__(
        self,
        job: StreamJob,
        views: DataFrame,
        forward: BatchSink | None = None,
        pace: Pace | None = None,
        closed_until: str | None = None,
    ):
        self._top = job.options.top
        self._rankings = ranking_table(job, "rankings")
        self._publisher = Publisher(
            job, self._rankings, pace or Pace(job.options.interval), forward
        )
        self._page_stats = add_stats_stage(job, views, self._revise, closed_until)
        self.top_pages = self._publisher.top_pages

    def _revise(self, updated_stats: DataFrame, batch_id: int) -> None:
        with KeyFilter(updated_stats.select(*LEADERBOARD_KEY)) as updated_boards:
            if batch_id == 0:
                self._store(updated_stats, batch_id)
            else:
                self._merge(
                    updated_stats,
                    read_boards(self._rankings, updated_boards, before=batch_id),
                    batch_id,
                )
            self._publisher.hold(updated_boards.keys, batch_id)
        self._publisher.release()

    def _merge(
        self, updated_stats: DataFrame, previous_rankings: DataFrame, batch_id: int
    ) -> None:
        cutoff = when(col("rank") == self._top, col("total_viewtime"))
        updates = updated_stats.select(
            *ENTRY_KEY, col("total_viewtime").alias("new_viewtime")
        )
        with_cutoff = previous_rankings.withColumn(
            "cut", F.max(cutoff).over(Window.partitionBy(*LEADERBOARD_KEY))
        )

        with cached(with_cutoff.join(updates, ENTRY_KEY, "left")) as entries:
            new_viewtime = col("new_viewtime")
            candidates = updated_stats.unionByName(
                entries.filter(new_viewtime.isNull()).select(*updated_stats.columns)
            )
            dropped_to_cutoff = entries.filter(
                (new_viewtime < col("total_viewtime")) & (new_viewtime <= col("cut"))
            )
            if dropped_to_cutoff.count() == 0:
                self._store(candidates, batch_id)
                return
            with KeyFilter(
                dropped_to_cutoff.select(*LEADERBOARD_KEY)
            ) as boards_to_recompute:
                unchanged_stats = read_boards(
                    self._page_stats, boards_to_recompute
                ).filter(col("revision") < batch_id)
                self._store(
                    candidates.unionByName(
                        unchanged_stats.join(entries, ENTRY_KEY, "left_anti")
                    ),
                    batch_id,
                )

    def _store(self, candidates: DataFrame, batch_id: int) -> None:
        rankings = rank_pages(candidates.drop("revision"), self._top)
        self._rankings.upsert(
            rankings.withColumn("revision", lit(batch_id).cast("long")), batch_id
        )


class PageStatsJob(StreamJob):
    """Incrementally updates the ``page_stats`` table from a stream of enriched views."""

    def __init__(self, views: DataFrame, home: str, options: StreamOptions):
        super().__init__(views.sparkSession, home, options)
        self.page_stats = add_stats_stage(self, views)


class RevisedTopPagesJob(StreamJob):
    """Updates the ``top_pages`` table from a stream of enriched views, revising at most once per interval."""

    def __init__(
        self,
        views: DataFrame,
        home: str,
        options: StreamOptions,
        clock: Callable[[], float] = time.time,
    ):
        super().__init__(views.sparkSession, home, options)
        self.top_pages = RevisionStage(
            self, views, pace=Pace(options.interval, clock)
        ).top_pages


def window_page_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and aggregate view time and distinct users per one-minute hopping window, gender and page."""
    job = replay_by_offset(
        spark, data_dir, with_view_enrichment(PageStatsJob, data_dir), CONSOLE_OPTIONS
    )
    return job.page_stats.read().drop("revision")


def top_pages_revised_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish leaderboards immediately, revise them for late-arriving views, and return their latest revisions."""
    job = replay_by_offset(
        spark, data_dir, with_view_enrichment(RevisedTopPagesJob, data_dir)
    )
    return job.top_pages.read().drop("message_key")


# Once all views have been processed, the streaming table matches the batch result.
FINAL_PAGE_STATS_SQL = PAGE_STATS_SQL
