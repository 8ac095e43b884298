"""Find benchmark passages in training documents using a distributed positional inverted index.

The index is partitioned by document: each *segment* indexes a few megabytes of whole texts, so posting lists do
not grow with the corpus. The benchmark is indexed the same way, in *blocks*. Joining the indexes on the term
keeps only the posting lists of shared terms, and each (segment, block) pair is then matched independently.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from hopboard.llm.postings import Segment, build_posting_lists, match
from hopboard.llm.selection import document_key, anti_join_keys
from hopboard.llm.words import Words, iter_text_chunks
from hopboard.operators.skew import fits_broadcast
from hopboard.session import task_count
from hopboard.storage import materialize, temporary_steps

WINDOW_WORDS = 13
# A document is contaminated if exact matches cover at least one in this many words.
WORDS_PER_HIT = 20
SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20
# Sentinel term for the row listing a segment's texts. Words are never empty, so it cannot collide.
DIRECTORY_TERM = ""


def build_index(
    df: DataFrame, id_column: str = "doc_id", segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build an inverted index of ``text`` with one row of packed ``positions`` per ``segment`` and ``term``.

    Each segment also has a directory row, whose ``texts`` list the ``id`` and ``n_words`` of its texts in order.
    Materialize the index before searching it. It can then be reused across benchmarks.
    """

    def invert_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, chunk in enumerate(
            iter_text_chunks(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            words = Words(chunk["text"])
            texts = pa.StructArray.from_arrays(
                [chunk["id"], pa.array(words.counts)], ["id", "n_words"]
            )
            directory = pa.ListArray.from_arrays([0, len(texts)], texts)
            yield pa.record_batch(
                {
                    "segment": [segment_id],
                    "term": [DIRECTORY_TERM],
                    "positions": [b""],
                    "texts": directory,
                }
            )
            terms, positions = build_posting_lists(words)
            segment_ids = pa.repeat(segment_id, len(terms))
            null_texts = pa.nulls(len(terms), directory.type)
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "term": terms,
                    "positions": positions,
                    "texts": null_texts,
                }
            )

    id_type = df.schema[id_column].dataType.simpleString()
    schema = f"segment long, term string, positions binary, texts array<struct<id: {id_type}, n_words: long>>"
    return df.select(col(id_column).alias("id"), col("text").cast("string")).mapInArrow(
        invert_segments, schema
    )


def _join_posting_lists(index: DataFrame, item_index: DataFrame) -> DataFrame:
    """Join both indexes on term, broadcasting ``item_index`` if it fits and otherwise salting skewed terms by segment."""
    item_index = item_index.toDF("block", "term", "item_positions", "items")
    if fits_broadcast(item_index):
        return index.join(broadcast(item_index), "term")
    term_sizes = index.groupBy("term").agg(F.sum(length("positions")).alias("size"))
    term_sizes = materialize(term_sizes.join(item_index, "term", "semi"))
    size_fraction = when(col("term") == DIRECTORY_TERM, 1).otherwise(
        col("size") / (term_sizes.agg(F.sum("size")).first()[0] or 1)
    )
    num_tasks = task_count(index.sparkSession)
    # Only terms exceeding one task's share of the data are salted, so the task count bounds the broadcast size.
    skewed_terms = broadcast(
        term_sizes.select(
            "term", ceil(num_tasks * size_fraction).alias("lanes")
        ).filter("lanes > 1")
    )
    num_salts = coalesce("lanes", lit(1))
    salted_index = index.join(skewed_terms, "term", "left").withColumn(
        "lane", pmod(xxhash64("segment"), num_salts)
    )
    replicated_items = item_index.join(skewed_terms, "term", "left").withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_index.drop("lanes")
        .join(replicated_items.drop("lanes"), ["term", "lane"])
        .drop("lane")
    )


def _get_id_type(index: DataFrame) -> str:
    return index.schema["texts"].dataType.elementType["id"].dataType.simpleString()


def search(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all windows of ``benchmark`` (``item_id``, ``text``) in a materialized index.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It can match exactly
    or by proximity: in order, with at most ``slop`` other words in between. Returns one row per document span
    covered by an item's exact matches, and one per span covered by its proximity matches. The columns are
    ``segment`` and ``slot``, which identify the indexed text, ``doc_id``, ``item_id``, ``exact``, and the
    zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive).
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")

    def match_posting_lists(postings: pa.Table) -> pa.Table:
        texts, items = (
            postings[name].drop_null()[0].values for name in ("texts", "items")
        )
        corpus_segment = Segment(
            postings["positions"].combine_chunks(), texts.field("n_words").to_numpy()
        )
        benchmark_block = Segment(
            postings["item_positions"].combine_chunks(),
            items.field("n_words").to_numpy(),
        )
        slot, item_idx, exact, start, end = match(
            corpus_segment, benchmark_block, window, slop
        )
        id_columns = {
            "doc_id": texts.field("id").take(slot),
            "item_id": items.field("id").take(item_idx),
        }
        segment_ids = pa.repeat(postings["segment"][0], len(slot))
        return pa.table(
            {
                "segment": segment_ids,
                "slot": slot,
                **id_columns,
                "exact": exact,
                "start": start,
                "end": end,
            }
        )

    item_index = materialize(build_index(benchmark, "item_id", block_bytes))
    id_schema = f"doc_id {_get_id_type(index)}, item_id {_get_id_type(item_index)}"
    grouped_postings = (
        _join_posting_lists(index, item_index).drop("term").groupBy("segment", "block")
    )
    return grouped_postings.applyInArrow(
        match_posting_lists,
        f"segment long, slot long, {id_schema}, exact boolean, start long, end long",
    )


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the results of :func:`search` into one row per indexed text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), the sorted ``item_ids`` with exact
    matches, the ``near_item_ids`` with only proximity matches, and ``contaminated``.
    """
    is_exact = col("exact")
    preceding_rows = (
        Window.partitionBy("segment", "slot")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = col("end") - greatest(
        "start", F.max(when(is_exact, col("end"))).over(preceding_rows)
    )
    exact_items = collect_set(when(is_exact, col("item_id")))
    hits = matches.withColumn(
        "fresh", when(is_exact & (added_coverage > 0), added_coverage)
    ).groupBy("segment", "slot")
    hits = hits.agg(
        F.sum("fresh").alias("n_hit"),
        sort_array(exact_items).alias("item_ids"),
        sort_array(array_except(collect_set("item_id"), exact_items)).alias(
            "near_item_ids"
        ),
    )
    texts = index.filter(col("term") == DIRECTORY_TERM).select(
        "segment", posexplode("texts").alias("slot", "text")
    )
    n_hit = coalesce("n_hit", lit(0))
    return texts.join(hits, ["segment", "slot"], "left").select(
        col("text.id").alias("doc_id"),
        "text.n_words",
        n_hit.alias("n_hit"),
        *(
            coalesce(name, array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        ),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= col("text.n_words"))).alias(
            "contaminated"
        ),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index and search documents (``doc_id``, ``text``), returning the :func:`summarize_contamination` report.

    Each input row produces one output row, even with a null or duplicate ID. Null and empty texts have no words,
    and long texts are not truncated. Items that share an ID count as one; an item with a null ID counts towards
    ``n_hit`` but is not listed. Other columns are ignored. An empty benchmark produces no matches, and empty
    input produces an empty result.
    """
    index = materialize(build_index(documents))
    return summarize_contamination(index, search(index, benchmark, window, slop))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    with temporary_steps() as materialize_result:
        report = find_contamination(
            documents.select(document_key().alias("doc_id"), "text"), benchmark, window
        )
        contaminated_keys = materialize_result(
            report.filter("contaminated").select("doc_id")
        )
    return anti_join_keys(documents, document_key(), contaminated_keys)
