"""Shared streaming job infrastructure: options, checkpoints, watermarks and query lifecycle."""

import json
import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    struct,
    timestamp_seconds,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopboard.functions.clock import DAY, MINUTE
from hopboard.operators.ranking import TOP
from hopboard.operators.windows import (
    WATERMARK_SHIFT,
    HOPPING_MINUTE,
    Hopping,
    watermarked,
)
from hopboard.session import session_settings, get_state_partition_count
from hopboard.sinks.folders import BatchLog, InterstageLog
from hopboard.sources.backlog import Backlog
from hopboard.storage import SharedPath, cached, require_same_settings, temporary_steps

# In seconds: an effectively infinite watermark delay, and a timestamp that closes all windows despite that delay.
UNBOUNDED_DURATION = 20_000 * 365 * DAY
END_OF_TIME = 2 * UNBOUNDED_DURATION

# Defaults that the session can override. RocksDB keeps state off-heap and checkpoints incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchSink = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job. Durations are in seconds.

    ``lateness`` is how far a view may lag the maximum event time and still be counted; None means no limit.
    Views beyond that go to ``late_views``. Disable ``keep_late_views`` only if late data is impossible.
    ``interval`` is the trigger interval of a live run, and the minimum time between revisions of a ranking.
    ``console_rows`` is the number of records to print per batch, and ``zone`` is the time zone of record keys.
    """

    windows: Hopping = HOPPING_MINUTE
    top: int = TOP
    lateness: int | None = MINUTE
    interval: int = MINUTE
    console_rows: int = 0
    zone: str = "UTC"
    keep_late_views: bool = True


class StreamJob:
    """One or more streaming queries, called *stages*, that store checkpoints and tables under ``job_dir``.

    Add upstream stages first. Creating a job with the same ``job_dir`` resumes it from its checkpoints.
    """

    def __init__(self, spark: SparkSession, job_dir: str, options: StreamOptions):
        self.spark = spark
        self.home = job_dir
        self.options = options
        self._stages: dict[str, DataStreamWriter] = {}
        self._settings: dict[str, Mapping[str, str]] = {}
        self._clocks: dict[str, SharedPath] = {}
        self._relays: dict[str, InterstageLog] = {}
        self._after_batch: dict[str, Callable[[int], None]] = {}
        self._timers: list[Callable[[bool], None]] = []
        self._watched: DataFrame | None = None
        self.late_views = BatchLog(spark, f"{job_dir}/late_views")
        require_same_settings(
            spark, job_dir, windows=astuple(options.windows), top=options.top
        )

    def add_stage(
        self, name: str, df: DataFrame, sink: BatchSink, output_mode: str = "append"
    ) -> None:
        """Add a stage that calls ``sink`` with each micro-batch and its ID. A batch is replayed after a failure."""
        if self._watched is not None:
            df, sink = self._keeping_late_views(name, df, sink)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps():
                sink(batch_df, batch_id)
            # Modifying the stage's input is safe here, because the query cannot be listing files concurrently.
            if name in self._after_batch:
                self._after_batch[name](batch_id)

        self.add_writer(
            name, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def add_writer(self, name: str, writer: DataStreamWriter) -> None:
        """Add a stage that writes to a built-in Spark sink."""
        self._stages[name] = writer.option(
            "checkpointLocation", f"{self.home}/checkpoints/{name}"
        )

    def configure(self, stage: str, settings: Mapping[str, str]) -> None:
        """Set Spark configuration overrides to apply when ``stage`` starts."""
        self._settings[stage] = settings

    def with_ticks(self, stage: str, df: DataFrame, time_column: str) -> DataFrame:
        """Union ``df`` with the stage's ticks: timestamp-only heartbeat rows that advance event time when idle."""
        self._clocks[stage] = SharedPath(
            self.spark, f"{self.home}/clocks/{stage}"
        ).make_folder()
        raw_ticks = self.spark.readStream.text(str(self._clocks[stage]))
        ticks = raw_ticks.select(
            timestamp_seconds(col("value").cast("long")).alias(time_column)
        )
        return df.unionByName(ticks, allowMissingColumns=True)

    def with_watermark(
        self, views: DataFrame, tick_stage: str | None = None
    ) -> DataFrame:
        """Add a watermark so that the next stage can evict state older than the allowed lateness."""
        self._watched = views if self.options.keep_late_views else None
        df = self.with_ticks(tick_stage, views, "ts") if tick_stage else views
        return watermarked(
            df,
            (
                UNBOUNDED_DURATION
                if self.options.lateness is None
                else self.options.lateness
            ),
        )

    def with_clock(self, stage: str, views: DataFrame) -> DataFrame:
        """Add a watermark that ticks can also advance, for a stage that emits windows only when they close."""
        return self.with_watermark(views, stage)

    def add_relay(self, name: str, consumer_stage: str) -> InterstageLog:
        """Create an intermediate log that feeds a downstream stage and is pruned as it is consumed."""
        interstage_log = self._relays[consumer_stage] = InterstageLog(
            self.spark, f"{self.home}/{name}"
        )
        self._after_batch[consumer_stage] = interstage_log.release
        return interstage_log

    def add_timer(self, callback: Callable[[bool], None]) -> None:
        """Register a callback, invoked with an end-of-input flag every second of a live run and after catching up."""
        self._timers.append(callback)

    def echo(self, df: DataFrame) -> None:
        """Print up to ``console_rows`` records of a batch's output."""
        if self.options.console_rows and not df.isEmpty():
            df.show(self.options.console_rows, truncate=40)

    def catch_up(self) -> None:
        """Process all available input, stage by stage, and stop. Open windows stay open."""
        for stage in self._stages:
            self.catch_up_stage(stage)
        self._call_timers(final=False)

    def catch_up_stage(self, stage: str) -> None:
        """Process all available input for one stage."""
        with self._query(stage, availableNow=True) as query:
            query.awaitTermination()
        if stage in self._relays:
            self._relays[stage].release()

    def finish(self, until: datetime | None = None, rate_limited: bool = False) -> None:
        """Catch up, advance event time to ``until`` (default ``END_OF_TIME``), and emit the windows that close.

        Set ``rate_limited`` if a source is throttled; otherwise the tick would advance the watermark past unread input.
        """
        epoch_seconds = END_OF_TIME if until is None else int(until.timestamp())
        for stage in self._stages:
            if rate_limited and stage in self._clocks:
                self.catch_up_stage(stage)
            self._tick(stage, epoch_seconds)
            self.catch_up_stage(stage)
        self._call_timers(final=until is None)

    def feed(
        self, backlogs: Sequence[Backlog], num_slices: int, closing: bool = False
    ) -> None:
        """Run the first stage on the next ``num_slices`` slices of aligned backlogs, one per micro-batch, and stop.

        Each slice is delivered at the end of the previous batch, so the stage never reads a partial slice.
        If ``closing``, the last slice is delivered with an ``END_OF_TIME`` tick.
        """
        stage = next(iter(self._stages))

        def deliver_next_slice(*_: int) -> None:
            nonlocal num_slices
            if (num_slices := num_slices - 1) >= 0:
                for backlog in backlogs:
                    backlog.deliver()
                if closing and not num_slices:
                    self._tick(stage, END_OF_TIME)

        self._after_batch[stage] = deliver_next_slice
        deliver_next_slice()
        with self._query(stage, processingTime="0 seconds") as query:
            query.processAllAvailable()

    def replay(self, *backlogs: Backlog) -> None:
        """Process all remaining backlog slices and close every window. Downstream stages run after each slice."""
        _, *downstream_stages = self._stages
        while num_remaining := len(backlogs[0].undelivered):
            num_slices = 1 if downstream_stages else num_remaining
            self.feed(backlogs, num_slices, closing=num_slices == num_remaining)
            for stage in downstream_stages:
                if num_slices == num_remaining:
                    self._tick(stage, END_OF_TIME)
                self.catch_up_stage(stage)
        self._call_timers(final=True)

    def run(self, stop_event: threading.Event | None = None) -> None:
        """Run all stages until ``stop_event`` is set or, if omitted, until SIGINT or SIGTERM. Failures propagate."""
        with ExitStack() as stack:
            if stop_event is None:
                stop_event = threading.Event()
                for signum in (signal.SIGINT, signal.SIGTERM):
                    stack.callback(
                        signal.signal,
                        signum,
                        signal.signal(signum, lambda *_: stop_event.set()),
                    )
            trigger_interval = f"{self.options.interval} seconds"
            queries = [
                stack.enter_context(self._query(stage, processingTime=trigger_interval))
                for stage in self._stages
            ]
            while not stop_event.is_set() and not any(
                query.awaitTermination(1) for query in queries
            ):
                self._call_timers(final=False)

    def _tick(self, stage: str, epoch_seconds: int) -> None:
        if stage in self._clocks:
            self._clocks[stage].add_file(f"tick-{uuid4().hex}", str(epoch_seconds))

    def _call_timers(self, final: bool) -> None:
        for callback in self._timers:
            callback(final)

    def _keeping_late_views(
        self, stage: str, df: DataFrame, sink: BatchSink
    ) -> tuple[DataFrame, BatchSink]:
        """Union the input views with the stage's output, and wrap ``sink`` to write late views to a side output.

        A late view was dropped from windows already closed at its ``watermark_ms``, but counted in any others.
        """
        views, self._watched = self._watched.select(struct("*").alias("_view")), None

        def split_batch(batch_df: DataFrame, batch_id: int) -> None:
            watermark_ms = self._watermark_ms(stage, batch_id)
            with cached(
                batch_df.filter(
                    isnull("_view") | (unix_millis("_view.ts") <= watermark_ms)
                )
            ) as filtered_df:
                sink(filtered_df.filter(isnull("_view")).drop("_view"), batch_id)
                late_df = filtered_df.filter(isnotnull("_view")).selectExpr(
                    "_view.*", f"{watermark_ms}L AS watermark_ms"
                )
                if batch_id == 0 or not late_df.isEmpty():
                    self.late_views.append(late_df, batch_id)

        return df.unionByName(views, allowMissingColumns=True), split_batch

    def _watermark_ms(self, stage: str, batch_id: int) -> int:
        """Return a batch's late-data threshold: the watermark checkpointed with the previous batch."""
        offset_file = SharedPath(
            self.spark, f"{self.home}/checkpoints/{stage}/offsets/{batch_id - 1}"
        )
        return (
            json.loads(offset_file.read_text().splitlines()[1])["batchWatermarkMs"]
            if batch_id
            else 0
        ) - 1000 * WATERMARK_SHIFT

    @contextmanager
    def _query(self, stage: str, **trigger: object) -> Iterator[StreamingQuery]:
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_state_partition_count(self.spark)
        )
        # Only stages that receive ticks can emit output in a no-data micro-batch.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            stage in self._clocks
        )
        with session_settings(
            self.spark, {**settings, **self._settings.get(stage, {})}
        ):
            query = self._stages[stage].trigger(**trigger).start()
        try:
            yield query
        finally:
            query.stop()


def union_carryover(batch_df: DataFrame, carryover_df: DataFrame | None) -> DataFrame:
    """Union a batch with any rows carried over from the previous batch."""
    return (
        batch_df
        if carryover_df is None
        else batch_df.unionByName(carryover_df, allowMissingColumns=True)
    )
