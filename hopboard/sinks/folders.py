"""Plain Parquet sinks for jobs that may be retried or stopped at any point.

Rows are written to a staging path and then published with a single rename, so readers never see partial
writes and retries are idempotent. Like Spark's own streaming checkpoints, this requires a file
system with atomic renames and one writer at a time.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopboard.storage import OwnPath, SharedPath


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with a no-op write, since a stream commits its state only when the batch is consumed."""
    df.write.format("noop").mode("append").save()


def _write_staging(df: DataFrame, root: SharedPath) -> OwnPath:
    staging_path = OwnPath(root, "_draft")
    df.write.parquet(str(staging_path))
    return staging_path


def replace_output(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df`` and return the stored rows.

    Data goes in a ``run=N`` subdirectory. The previous run is retained as ``_replaced-...``, which readers skip.
    """
    root = SharedPath(df.sparkSession, path)
    staging_path = _write_staging(df, root)
    previous_runs = root.labels("run")
    for run in previous_runs:
        (root / f"run={run}").hide()
    staging_path.publish_as(root / f"run={max(map(int, previous_runs), default=0) + 1}")
    return df.sparkSession.read.schema(df.schema).parquet(str(staging_path))


class BatchLog:
    """An append-only table with one ``batch=N`` partition per write, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = SharedPath(spark, path)

    def batches(self) -> list[int]:
        """Return the published batch IDs in ascending order."""
        return sorted(map(int, self._root.labels("batch")))

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Publish ``df`` as ``batch_id`` (default: the next ID) unless it exists. Return the stored batch."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        target_path = self._root / f"batch={batch_id}"
        if target_path.exists():
            force_evaluation(df)
        else:
            self._publish(df, target_path)
        return self._spark.read.schema(df.schema).parquet(str(target_path))

    def read(self) -> DataFrame:
        """Read all published rows."""
        return self._spark.read.parquet(str(self._root)).drop("batch")

    def _publish(self, df: DataFrame, target_path: SharedPath) -> OwnPath:
        staging_path = _write_staging(df, self._root)
        staging_path.publish_as(target_path)
        return staging_path


class InterstageLog(BatchLog):
    """An intermediate log between two stages of a job. Batches written by this run are deleted once consumed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written: list[OwnPath] = []
        self._seen_after: dict[OwnPath, float] = {}

    def stream(self, schema: StructType) -> DataFrame:
        """Read the published batches as a stream. Each micro-batch includes all new batches."""
        return self._spark.readStream.schema(schema).parquet(
            str(self._root.make_folder()), recursiveFileLookup=True
        )

    def release(self, processed_batch_id: float = math.inf) -> None:
        """Delete batches consumed as of the reader's ``processed_batch_id``. By default, assume all input is committed.

        Existing batches are read by the next micro-batch at the latest, which commits before the one after it
        starts. The latest batch is always retained because its writer may still retry it.
        """
        for batch_path in self._written[:-1]:
            if (
                self._seen_after.setdefault(batch_path, processed_batch_id) + 2
                <= processed_batch_id
            ):
                batch_path.remove()
                self._written.remove(batch_path)
                del self._seen_after[batch_path]

    def _publish(self, df: DataFrame, target_path: SharedPath) -> OwnPath:
        self._written.append(batch_path := super()._publish(df, target_path))
        return batch_path
