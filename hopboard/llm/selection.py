"""Join helpers for filtering and editing documents while minimizing the amount of text shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when, xxhash64

from hopboard.llm.expressions import replace_spans, text_or_empty
from hopboard.operators.membership import with_bloom_filter_flag
from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize


def document_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Duplicate rows share a key."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("version"))


def join_by_key(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a materialized ``lookup`` table that has one row per ``key``.

    Intended for lookups that cover a minority of the keys. Each input row is returned as the struct ``row`` to
    avoid column name collisions. Rows ruled out by a Bloom filter bypass the join and its shuffle. Hot keys are salted.
    """
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    flagged = with_bloom_filter_flag(keyed, lookup, ["key"])
    joined = lookup_join(
        flagged.filter("maybe").drop("maybe"),
        lookup,
        ["key"],
        how,
        salt=spark_partition_id(),
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        flagged.filter("not maybe").drop("maybe"), allowMissingColumns=True
    )


def join_and_deduplicate(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Inner join like :func:`join_by_key`, deduplicating rows by key. Each task shuffles at most one row per key."""
    flagged = with_bloom_filter_flag(
        df.select(key.alias("key"), struct("*").alias("row")), lookup, ["key"]
    )
    return (
        flagged.filter("maybe")
        .drop("maybe")
        .dropDuplicates(["key"])
        .join(lookup, "key")
    )


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column DataFrame ``keys``."""
    return join_by_key(df, key, materialize(keys.toDF("key").distinct())).select(
        "row.*"
    )


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``keys``."""
    excluded_keys = materialize(
        keys.toDF("key").distinct().withColumn("listed", lit(True))
    )
    return (
        join_by_key(df, key, excluded_keys, "left")
        .filter(col("listed").isNull())
        .select("row.*")
    )


def with_spans_replaced(
    documents: DataFrame, key: Column, spans: DataFrame, replacement: str
) -> DataFrame:
    """Replace the text spans listed in ``spans`` (``key``, ``spans``) and update ``n_chars``, if present."""
    edited = join_by_key(documents, key, materialize(spans), "left")
    edited = edited.withColumn(
        "text", replace_spans(col("row.text"), col("spans"), replacement)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("spans").isNull(), col("row.n_chars")).otherwise(length)
        )
    return edited.select(row.alias("row")).select("row.*")
