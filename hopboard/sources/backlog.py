"""Replay a stored log into a streaming job in order, one slice at a time."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, unix_seconds

from hopboard.operators.ordered import with_slice_number
from hopboard.sources.logs import get_max_batch_bytes
from hopboard.storage import OwnPath, create_scratch_dir, estimate_size_bytes

# Even for a small log, a replay should produce intermediate results and exercise late-data handling.
MIN_ORDERED_SLICES = 3
MAX_OFFSET = 2**63 - 1


def estimate_slice_count(log_df: DataFrame) -> int:
    """Estimate how many micro-batches to split a stored log into so each fits the cluster's batch size limit."""
    return max(
        MIN_ORDERED_SLICES,
        1 + estimate_size_bytes(log_df) // get_max_batch_bytes(log_df.sparkSession),
    )


def compute_slice_boundaries(
    log_df: DataFrame, order_col: Column, num_slices: int
) -> list[int]:
    """Return integer ``order_col`` boundaries that split the log into at most ``num_slices`` similarly sized slices."""
    if num_slices < 2:
        return []
    quantiles = [index / num_slices for index in range(1, num_slices)]
    return sorted(
        set(
            log_df.agg(
                percentile_approx(order_col, quantiles, 20 * num_slices)
            ).first()[0]
            or []
        )
    )


def find_offsets_for_times(log_df: DataFrame, timestamps: list[int]) -> list[int]:
    """Return the lowest offset received at or after each of the ascending ``timestamps`` (epoch microseconds)."""
    sliced_df = with_slice_number(
        log_df, unix_micros("received_at"), lit(timestamps), len(timestamps), "slice"
    )
    min_offsets = dict(sliced_df.groupBy("slice").agg(F.min("log_offset")).collect())
    return sorted(
        accumulate(
            (
                min_offsets.get(slice_id, MAX_OFFSET)
                for slice_id in range(len(timestamps), 0, -1)
            ),
            min,
        )
    )


class Backlog:
    """A log split into consecutive slices, which :meth:`deliver` publishes to :meth:`stream` as whole micro-batches.

    A file stream orders files by modification time, regardless of content, so jobs that need ordered input
    read a backlog instead. Splitting takes one pass with no shuffle, and rows tied on ``order_col`` share a slice.
    """

    def __init__(
        self, log_df: DataFrame, order_col: Column, boundaries: Sequence[object]
    ):
        self._log = log_df
        self._sliced = with_slice_number(
            log_df, order_col, lit(list(boundaries)), len(boundaries), "slice"
        )
        self.undelivered = list(range(len(boundaries) + 1))
        self._unreleased: list[OwnPath] = []
        scratch_dir = create_scratch_dir(log_df.sparkSession, "backlog")
        self._waiting = scratch_dir.child("waiting")
        self._delivered = (scratch_dir.path / "delivered").make_folder()
        self._sliced.write.partitionBy("slice").parquet(str(self._waiting))

    @classmethod
    def by_offset(cls, log_df: DataFrame) -> "Backlog":
        """Split ``log_df`` evenly by ``log_offset``."""
        offset = col("log_offset")
        return cls(
            log_df,
            offset,
            compute_slice_boundaries(log_df, offset, estimate_slice_count(log_df)),
        )

    def lateness(self, time_col: str = "ts") -> int:
        """Return a watermark delay in seconds that drops no rows: just over the maximum lag behind an earlier slice."""
        epoch_seconds = unix_seconds(time_col)
        ranges = sorted(
            self._sliced.groupBy("slice")
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .collect()
        )
        running_max = accumulate((max_ts for _, _, max_ts in ranges[:-1]), max)
        return 2 + max(
            [
                0,
                *(
                    max_ts - min_ts
                    for max_ts, (_, min_ts, _) in zip(
                        running_max, ranges[1:], strict=True
                    )
                ),
            ]
        )

    def stream(self) -> DataFrame:
        """Read the delivered slices as a stream."""
        reader = self._log.sparkSession.readStream.schema(self._log.schema)
        return reader.parquet(str(self._delivered), recursiveFileLookup=True)

    def deliver(self) -> None:
        """Atomically publish the next slice to the stream. Only the previous slice may still be uncommitted."""
        while len(self._unreleased) > 1:
            self._unreleased.pop(0).remove()
        slice_id = self.undelivered.pop(0)
        slice_path = self._waiting.child(f"slice={slice_id}")
        if not slice_path.path.exists():
            self._log.limit(0).write.parquet(str(slice_path))
        slice_path.publish_as(self._delivered / f"slice-{slice_id}")
        self._unreleased.append(slice_path)
