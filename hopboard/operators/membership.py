"""Semi-joins and Bloom filters that prune a large table to the keys of a smaller one before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from hopboard.operators.skew import fits_broadcast

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 21
KEYS_PER_FILTER_WORD = 6


def with_bloom_filter_flag(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``maybe`` flag that is false only if a Bloom filter shows that the row's ``keys`` are not in ``build_df``.

    ``build_df`` is read twice, so it should be materialized or cached.
    """
    num_words = min(build_df.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(*keys), lit(num_words))
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, F.hash(lit(seed), *keys)) for seed in range(3)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = build_df.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    joined = probe_df.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    return joined.select(
        *probe_df.columns,
        col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("maybe")
    )


class KeyFilter:
    """Context manager that caches the distinct rows of ``keys`` for filtering other tables by semi-join."""

    def __init__(self, keys: DataFrame):
        self.keys, self.count = keys.distinct(), 0

    def __enter__(self) -> "KeyFilter":
        self.count = self.keys.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keys.unpersist()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys on all key columns."""
        # Build a new query plan so that its size estimate reflects the cached blocks.
        keys = self.keys.select("*")
        if fits_broadcast(keys):
            return df.join(broadcast(keys), keys.columns, "left_semi").select(
                *df.columns
            )
        candidates = with_bloom_filter_flag(df, keys, keys.columns).filter("maybe")
        return candidates.join(keys, keys.columns, "left_semi").select(*df.columns)
