"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

Each block element and text block is scored for whether it contains main text, based on its subtree densities,
attribute tokens, depth and siblings (:mod:`hopboard.llm.dom`). The scores are then decoded over the DOM tree,
so that dropping a node also drops all of its descendants.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    shiftrightunsigned,
    xxhash64,
)

from hopboard.llm.boosting import Tree, fit, predict_log_odds
from hopboard.llm.dom import DomForest
from hopboard.llm.layouts import Layout
from hopboard.llm.words import iter_text_chunks
from hopboard.storage import materialize

NUM_SYNTHETIC_PAGES = 3800
WEAK_LABEL_SAMPLE_SIZE = 200
# Training set limits: the maximum number of pages, and of nodes sampled per page.
MAX_TRAINING_PAGES = 4000
NODES_PER_PAGE = 32
CHUNK_BYTES = 1 << 20
LABELLED_SCHEMA = "html string, main_text string"


def _sample_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct pages with the lowest hashes, pre-filtering to limit each task's output."""
    keyed_df = pages_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("html"), 11) / float(1 << 53)
    )
    distinct_count = keyed_df.agg(approx_count_distinct("draw")).first()[0]
    candidates_df = keyed_df.filter(
        col("draw") * distinct_count <= 2 * sample_size
    ).dropDuplicates(["draw"])
    return candidates_df.orderBy("draw").limit(sample_size).drop("draw")


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = NUM_SYNTHETIC_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate labelled pages (``html``, ``main_text``) with random layouts."""

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(
                *(Layout(seed).page() for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch({"html": html, "main_text": main_text})

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        render_pages, LABELLED_SCHEMA
    )


def sample_weakly_labelled_pages(
    pages_df: DataFrame, sample_size: int = WEAK_LABEL_SAMPLE_SIZE
) -> DataFrame:
    """Sample ``sample_size`` pages and keep those with one clean article element, using its text as a weak label."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            forest = DomForest(chunk["html"].to_pylist())
            has_clean_article, in_article = forest.marked_article()
            yield chunk.append_column(
                "main_text", pa.array(map("\n".join, forest.texts(in_article)))
            ).filter(has_clean_article)

    return _sample_pages(
        pages_df.select(col("html").cast("string")).dropna(), sample_size
    ).mapInArrow(label_batches, LABELLED_SCHEMA)


def _build_training_examples(html: str, main_text: str) -> bytes:
    """Serialize a sample of a page's nodes as features followed by a label: whether the subtree contains main text."""
    forest = DomForest([html])
    is_main_text = np.zeros(len(forest.parent), bool)
    for start, _, length in SequenceMatcher(
        None, forest.blocks, main_text.split("\n")
    ).get_matching_blocks():
        is_main_text[np.flatnonzero(forest.is_text)[start : start + length]] = True
    examples = np.vstack([forest.features(), forest.beneath(is_main_text) > 0]).T
    # Weight the sample towards nodes with large subtrees, where a misclassification costs more.
    sort_keys = np.random.default_rng(len(html)).exponential(
        size=len(examples)
    ) / np.sqrt(forest.end - np.arange(len(examples)))
    return examples[np.argsort(sort_keys)[:NODES_PER_PAGE]].tobytes()


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> list[Tree]:
    """Fit the trees on up to ``max_pages`` distinct, non-null rows of ``labelled_df`` (``html``, ``main_text``)."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "nodes": [
                        _build_training_examples(**page) for page in batch.to_pylist()
                    ]
                }
            )

    sample_df = _sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    serialized_examples = sorted(
        sample_df.mapInArrow(featurize_batches, "nodes binary")
        .toArrow()["nodes"]
        .to_pylist()
    )
    if not serialized_examples:
        raise ValueError("there is no labelled page to learn from")
    examples = (
        np.frombuffer(b"".join(serialized_examples), np.float32)
        .reshape(-1, len(DomForest([""]).features()) + 1)
        .T
    )
    return fit(examples[:-1].copy(), examples[-1] > 0)


def train_weakly_supervised_extractor(pages_df: DataFrame) -> list[Tree]:
    """Train an extractor for an unlabelled crawl on synthetic pages and a weakly labelled sample of the crawl."""
    return train_extractor(
        materialize(
            generate_synthetic_pages(pages_df.sparkSession).union(
                sample_weakly_labelled_pages(pages_df)
            )
        )
    )


def extract_main_text(pages_df: DataFrame, trees: list[Tree]) -> DataFrame:
    """Extract the main text from each row's full ``html``. Returns ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Null or empty HTML and pages without main text produce
    an empty string. Nodes with a tied score are dropped. Null and duplicate IDs and URLs pass through, other
    columns are ignored, and empty input produces empty output. Does not shuffle.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            forest = DomForest(chunk["html"].to_pylist())
            blocks = forest.texts(
                forest.decode(predict_log_odds(trees, forest.features()))
            )
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(map("\n".join, blocks))
            )

    typed_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    extracted_df = typed_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
