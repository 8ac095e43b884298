"""Spark session defaults and helpers that operators use to size tasks and partitions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Sums that overflow 64 bits must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # Results do not depend on the session time zone; this only makes the console show UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch runs the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Applies to streaming queries on a cluster with no configured shuffle partition count.
MIN_STATE_PARTITIONS = 48
# Maximum compressed bytes that a small task reads from files and from a shuffle.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# AQE only coalesces partitions, so the initial shuffle partition count must be high enough.
SMALL_TASK_PARTITIONS = 600
# Delete shuffle files when their query or micro-batch ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "hopboard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; master and resources are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count, which is permanent and so must allow for executors not yet started."""
    if is_local(spark) or spark.conf.get("spark.sql.shuffle.partitions", None):
        return task_count(spark)
    return max(task_count(spark), MIN_STATE_PARTITIONS)


def task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use smaller tasks inside the block, for sorts and aggregations whose memory use far exceeds their input."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(max_bytes, parse_bytes(spark.conf.get(name)))
        for name, max_bytes in SMALL_TASK_BYTES.items()
    }
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings[partitions_key] = max(
        SMALL_TASK_PARTITIONS,
        int(spark.conf.get(partitions_key, None) or task_count(spark)),
    )
    with session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    ):
        yield
