"""Hot key detection and skew-aware joins.

Sampling in this module only affects how rows are partitioned. Results never depend on it.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hopboard.session import task_count
from hopboard.storage import estimate_size_bytes

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17
# A key with fewer sampled rows is too small to cause a straggler task, regardless of its share of the data.
MIN_SAMPLED_ROWS = 20
# Salt buckets are hash-partitioned and can collide, so keep each well below the average task size.
SALT_BUCKETS_PER_TASK = 4
# Approximate number of rows that fit in a task's memory across several consecutive sorts and aggregations.
ROWS_PER_TASK = 500_000


class HotKey(NamedTuple):
    """A key with more rows than the average task, and its number of salt buckets (``lanes``)."""

    hash: int
    rows: float
    lanes: int


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns to a fixed-size value. With no keys, all rows get the same hash."""
    return xxhash64(lit(0), *keys)


def stable_row_hash(rows: DataFrame) -> Column:
    """Hash each row's values and partition id. The result is stable across task retries.

    Duplicate rows share a hash only within a partition, so they never exceed one task's load.
    """
    return xxhash64(spark_partition_id(), *rows.columns)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[HotKey]:
    """Estimate from a sample which keys would overload a task."""
    sample = rows.select(hash_keys(keys).alias("hash")).sample(
        SAMPLE_FRACTION, SAMPLE_SEED
    )
    num_tasks = task_count(rows.sparkSession)
    # Fewer than num_tasks keys can exceed the per-task average, so the limit covers them all plus the rollup total.
    top_counts = (
        sample.rollup("hash").count().orderBy(desc("count")).limit(num_tasks + 1)
    )
    counts = {row["hash"]: row["count"] for row in top_counts.collect()}
    avg_rows_per_task = counts.pop(None, 0) / num_tasks
    return [
        HotKey(
            key_hash,
            count / SAMPLE_FRACTION,
            math.ceil(SALT_BUCKETS_PER_TASK * count / avg_rows_per_task),
        )
        for key_hash, count in counts.items()
        if count > avg_rows_per_task and count >= MIN_SAMPLED_ROWS
    ]


def is_hot_key(hot: Sequence[HotKey], keys: Sequence[str]) -> Column:
    """Check whether a row's key is in ``hot``."""
    return hash_keys(keys).isin([key.hash for key in hot])


def map_hot_keys(
    hot: Sequence[HotKey], keys: Sequence[str], values: list[int]
) -> Column:
    """Map each key in ``hot`` to the element of ``values`` at the same index."""
    return map_from_arrays(lit([key.hash for key in hot]), lit(values))[hash_keys(keys)]


class JoinSalter:
    """Salt a join on ``keys``: distribute a hot key's fact rows over buckets and replicate its lookup rows to each."""

    def __init__(self, hot: Sequence[HotKey], keys: Sequence[str]):
        self.keys = [*keys, "_lane"] if hot else list(keys)
        self._count = None
        if hot:
            self._count = when(
                is_hot_key(hot, keys),
                map_hot_keys(hot, keys, [key.lanes for key in hot]),
            ).otherwise(1)

    def spread(self, facts: DataFrame, salt: Column | None = None) -> DataFrame:
        if self._count is None:
            return facts
        salt_hash = stable_row_hash(facts) if salt is None else xxhash64(salt)
        return facts.withColumn("_lane", pmod(salt_hash, self._count).cast("int"))

    def copy(self, table: DataFrame) -> DataFrame:
        if self._count is None:
            return table
        return table.withColumn("_lane", explode(sequence(lit(0), self._count - 1)))


def repartition_and_apply(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    fan_out: float = 1,
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Repartition once by ``keys`` and apply ``transform``, whose groupings and windows must all include those keys.

    The rows that ``transform`` generates, about ``fan_out`` per input row, stay in their partition, and the
    partition count scales with them. Hot keys skip the repartition: their rows go to a second ``transform`` call
    with the second argument set to ``True``, where each operation shuffles by its own keys. ``rows`` should be
    materialized because it is sampled and counted; otherwise, pass materialized ``typical_rows`` with the same keys.
    """
    reference_rows = rows if typical_rows is None else typical_rows
    hot_keys = find_hot_keys(reference_rows, keys)
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(reference_rows.count() * fan_out / ROWS_PER_TASK),
    )
    if not hot_keys:
        return transform(rows.repartition(num_partitions, *keys), False)
    non_hot_rows = rows.filter(~is_hot_key(hot_keys, keys)).repartition(
        num_partitions, *keys
    )
    return transform(non_hot_rows, False).unionByName(
        transform(rows.filter(is_hot_key(hot_keys, keys)), True)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    typical_facts: DataFrame | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Run an inner or left equi-join of ``facts``, which may have hot keys, with a lookup table of any size.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and hot keys are
    salted with :class:`JoinSalter`. AQE skew handling cannot replace salting, as it applies neither to a join
    that follows an aggregation on the same key nor to a stateful stream. If given, ``salt`` determines a fact
    row's salt bucket instead of :func:`stable_row_hash`, and must be stable across task retries.

    A stream cannot be sampled, so its hot keys are estimated from ``typical_facts``, a batch of historical rows.
    The table is partitioned, sorted by the join keys and cached, so micro-batches shuffle only their own rows.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return facts.join(broadcast(table), keys, how)
    reference_facts = facts if typical_facts is None else typical_facts
    hot_keys = (
        [] if reference_facts.isStreaming else find_hot_keys(reference_facts, keys)
    )
    salter = JoinSalter(hot_keys, keys)
    table = salter.copy(table)
    if facts.isStreaming:
        table = (
            table.repartition(task_count(table.sparkSession), *salter.keys)
            .sortWithinPartitions(*salter.keys)
            .cache()
        )
        table.count()
    return salter.spread(facts, salt).join(table, salter.keys, how).drop("_lane")
