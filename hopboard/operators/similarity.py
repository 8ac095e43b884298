"""All-pairs set similarity join using prefix filtering (Xiao et al., 2008)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.skew import repartition_and_apply, lookup_join
from hopboard.session import small_tasks
from hopboard.storage import materialize

PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]
# Relax filters by this factor so floating-point rounding cannot drop a pair exactly at the threshold.
FLOAT_TOLERANCE_FACTOR = 1 - 1e-12
# Fraction of the required overlap that two sets must have in their prefixes to qualify for full verification.
PREFIX_EXTENSION_RATIO = 0.2


def _with_key_count(
    df: DataFrame, key: str, output_col: str, is_hot: bool
) -> DataFrame:
    """Add the row count per ``key`` as ``output_col``."""
    if is_hot:
        return lookup_join(
            df, materialize(df.groupBy(key).agg(count("*").alias(output_col))), [key]
        )
    return df.withColumn(output_col, count("*").over(Window.partitionBy(key)))


def generate_candidate_pairs(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return a superset of the similar pairs from distinct (``item``, ``member``) rows, with the smaller set first.

    Each set is sorted by ascending member frequency. Starting at their first common member, two similar sets must
    both have enough members left to reach the required overlap. Only the prefixes therefore need to be joined,
    and very frequent members, such as crawlers, sort too late to generate candidates.

    Large sets nearly always share some rare member, so the prefixes are extended until they hold more than
    ``PREFIX_EXTENSION_RATIO`` of any similar pair's required overlap. Pairs with less are pruned.
    """
    suffix_ratio = 1 - PREFIX_EXTENSION_RATIO

    def extract_prefixes(df: DataFrame, is_hot: bool) -> DataFrame:
        sized = _with_key_count(df, "item", "size", is_hot).filter(
            col("size") >= min_size
        )
        ranked = SkewAwareWindow(df, ["item"], ["sets", "member"], is_hot).running_sums(
            sized, place=lit(1)
        )
        shared = ranked.filter("sets > 1").select(
            "member", "item", "size", expr("size - place + 1").alias("rest")
        )
        return shared.filter(
            col("rest")
            >= suffix_ratio * FLOAT_TOLERANCE_FACTOR * threshold * col("size")
        )

    with_frequency = repartition_and_apply(
        memberships,
        ["member"],
        lambda df, is_hot: _with_key_count(df, "member", "sets", is_hot),
    )
    prefixes = materialize(
        repartition_and_apply(materialize(with_frequency), ["item"], extract_prefixes)
    )

    overlap_ratio = FLOAT_TOLERANCE_FACTOR * threshold / (1 + threshold)
    min_overlap = overlap_ratio * (col("size_a") + col("size_b"))
    smaller, larger = (
        prefixes.toDF("member", f"item_{side}", f"size_{side}", f"rest_{side}")
        for side in "ab"
    )
    return (
        lookup_join(
            larger,
            smaller.filter(
                col("rest_a") >= suffix_ratio * 2 * overlap_ratio * col("size_a")
            ),
            ["member"],
        )
        .filter(
            (struct("size_a", "item_a") < struct("size_b", "item_b"))
            & (col("size_a") >= min_overlap)
        )
        .filter(least("rest_a", "rest_b") >= suffix_ratio * min_overlap)
        .groupBy(*PAIR_COLUMNS)
        .count()
        .filter(col("count") >= PREFIX_EXTENSION_RATIO * min_overlap)
        .select(*PAIR_COLUMNS)
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return all pairs (``item_a < item_b``) whose member sets have a Jaccard similarity of at least ``threshold``.

    ``memberships`` has the columns ``item`` and ``member``, and may contain duplicates. Items with fewer than
    ``min_size`` members are excluded.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    with small_tasks(memberships.sparkSession):
        deduped = materialize(memberships.distinct())
        candidates = materialize(generate_candidate_pairs(deduped, threshold, min_size))
    right_items = materialize(candidates.select("item_b").distinct())
    overlap = count("*")
    sides = [
        struct(col(f"item_{side}").alias("item"), col(f"size_{side}").alias("size"))
        for side in "ab"
    ]
    ordered_pair_cols = [
        select_fn(*sides)[field]
        for field in ("item", "size")
        for select_fn in (least, greatest)
    ]
    return (
        lookup_join(deduped.withColumnRenamed("item", "item_a"), candidates, ["item_a"])
        .join(
            lookup_join(
                deduped.withColumnRenamed("item", "item_b"), right_items, ["item_b"]
            ),
            ["item_b", "member"],
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            overlap.alias("shared"),
            (overlap / (col("size_a") + col("size_b") - overlap)).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
        .withColumns(dict(zip(PAIR_COLUMNS, ordered_pair_cols, strict=True)))
    )
