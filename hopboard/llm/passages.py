"""Find exact and near-duplicate passages across documents using seeding, collinear chaining and alignment.

Every word 4-gram is a seed, since a passage with a fifth of its words edited may have no longer exact match. Each text
is first aligned with the earliest documents containing its seeds and exact runs, so the number of pairs is linear, not
quadratic, in a passage's occurrences; see :mod:`hopboard.llm.chaining`. Those documents may contain only fragments,
so seeds not yet covered by a passage are checked against progressively more of their occurrences until none remain.
A candidate source is skipped only if the seeds it shares span too few words for the aligner.

Long texts are split into overlapping pieces, which bounds the cost per pair even if a book quotes thousands of
documents. A passage that crosses a piece boundary is reported as two overlapping passages.
"""

from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    floor,
    get,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hopboard.llm.chaining import (
    ANCHOR_WORDS,
    FLANK_WORDS,
    MAX_GAP_WORDS,
    find_shared_passages,
)
from hopboard.llm.expressions import let, prefix_scan
from hopboard.llm.seeds import find_recurring_seeds
from hopboard.llm.selection import (
    document_key,
    join_by_key,
    semi_join_keys,
    with_spans_replaced,
)
from hopboard.llm.words import (
    Words,
    expand_group_indices,
    gram_hashes,
    sizes_to_offsets,
    split_by_size,
    iter_text_chunks,
)
from hopboard.operators.skew import lookup_join
from hopboard.session import SHUFFLE_CLEANUP_SETTINGS, session_settings, task_count
from hopboard.storage import materialize, temporary_steps

MIN_WORDS = 50
MIN_IDENTITY = 0.8
PIECE_WORDS = 4096
# The number of occurrences checked per seed grows by this factor on each pass.
HOLDER_GROWTH_FACTOR = 32
# Approximate number of seeds, or seed neighbours, that a task processes at a time.
SEEDS_PER_CHUNK = 1 << 18

# Maximum distance, in words, between the starts of consecutive seeds in a passage.
_SEED_STEP = MAX_GAP_WORDS + ANCHOR_WORDS
_POSITION_BITS = 20
_MEASURES = ("start", "end", "source_start", "source_end", "n_words", "n_edits")
_PASSAGE_SCHEMA = ", ".join(
    f"{name} long" for name in ("doc_id", "version", "source_doc_id", *_MEASURES)
)


def _pieces(documents: DataFrame, overlap: int) -> DataFrame:
    """Split texts every ``PIECE_WORDS`` words. A piece starts at ``offset`` and includes ``overlap`` extra words."""

    def build_words_regex(max_words: int) -> str:
        return rf"(?:[\p{{ASCII}}&&\P{{Alnum}}]*+[\P{{ASCII}}\p{{Alnum}}]++){{1,{max_words}}}+"

    def add_overlap(blocks: Column) -> Column:
        def build_piece(end: Column, i: Column) -> Column:
            overlap_text = regexp_extract(
                get(blocks, i + 1), build_words_regex(overlap), 0
            )
            offset = end - length(blocks[i])
            return struct(
                offset.alias("offset"),
                concat_ws("", blocks[i], overlap_text).alias("text"),
            )

        return transform(
            prefix_scan(transform(blocks, lambda block: length(block)), add),
            build_piece,
        )

    single_piece = array(struct(lit(0).alias("offset"), "text"))
    blocks = regexp_extract_all("text", lit(rf"\G{build_words_regex(PIECE_WORDS)}"), 0)
    pieces = when(octet_length("text") <= 2 * PIECE_WORDS, single_piece).otherwise(
        let(blocks, add_overlap)
    )
    pieces_df = documents.select(
        "doc_id", document_key()["version"].alias("version"), pieces.alias("pieces")
    )
    pieces_df = pieces_df.select(
        "doc_id", "version", explode_outer("pieces").alias("cut")
    ).select("doc_id", "version", "cut.*")
    return pieces_df.withColumn("piece", xxhash64("doc_id", "version", "offset"))


def _min_seed_span(min_words: int) -> int:
    """Return the minimum distance the aligner requires between the starts of a chain's first and last seeds."""
    return min_words - 2 * FLANK_WORDS - ANCHOR_WORDS


def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Return the seeds that occur in more than one document.

    Adds the occurrence count (``holders``), the earliest piece containing the seed (``source``), and whether that
    piece belongs to an earlier document (``repeated``).
    """
    seed_stats = seeds.groupBy(col("seed").alias("key")).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        min_by("piece", "doc_id").alias("source"),
        count("*").alias("holders"),
    )
    shared = join_by_key(
        seeds, col("seed"), materialize(seed_stats.filter("first < last").drop("last"))
    )
    return shared.select(
        "row.*",
        "source",
        "holders",
        (col("first") < col("row.doc_id")).alias("repeated"),
    )


def _build_seed_index(
    texts: DataFrame, n_bytes: int, min_words: int, min_identity: float
) -> DataFrame:
    """Build one row per piece with its sorted shared ``seeds``, keeping runs long enough for a passage or source."""
    min_span = (
        int(min_identity * (_min_seed_span(min_words) + ANCHOR_WORDS)) - ANCHOR_WORDS
    )

    def filter_chainable_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, seeds in _unpack_seed_index(batches):
            first, last = _find_seed_runs(seeds["row"], seeds["place"])
            mask = np.repeat(
                seeds["place"][last] - seeds["place"][first] >= min_span,
                last - first + 1,
            )
            rows, sizes = np.unique(seeds["row"][mask], return_counts=True)
            seed_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32),
                chunk["seeds"].flatten().filter(mask),
            )
            yield chunk.select(["doc_id", "piece"]).take(rows).append_column(
                "seeds", seed_lists
            )

    shared = _find_shared_seeds(
        materialize(find_recurring_seeds(texts, n_bytes, ANCHOR_WORDS))
    )
    seeds = collect_set(struct("place", "seed", "holders", "source", "repeated"))
    index = shared.groupBy("doc_id", "piece").agg(sort_array(seeds).alias("seeds"))
    return index.mapInArrow(filter_chainable_seeds, index.schema)


def _unpack_seed_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Yield index chunks with flattened seed fields, each seed's ``row``, and positions that increase across rows."""
    for batch in batches:
        sizes = batch["seeds"].value_lengths().to_numpy()
        for rows in split_by_size(sizes, SEEDS_PER_CHUNK):
            flat, row = (
                batch[rows]["seeds"].flatten(),
                expand_group_indices(sizes[rows])[0],
            )
            seeds = {
                field.name: flat.field(field.name).to_numpy(zero_copy_only=False)
                for field in flat.type
            }
            yield batch[rows], {
                **seeds,
                "row": row,
                "place": (row << _POSITION_BITS) + seeds["place"],
            }


def _find_seed_runs(
    groups: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of same-group seeds that are close enough to chain."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (groups[1:] != groups[:-1]) | (np.diff(positions) > _SEED_STEP)
    return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])


def _find_initial_candidate_pairs(index: DataFrame, min_words: int) -> DataFrame:
    """Pair each ``piece`` with every ``source`` that has the first occurrence of one of its seed runs or exact runs."""
    run_length = min_words - ANCHOR_WORDS + 1

    def find_seed_run_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, seeds in _unpack_seed_index(batches):
            idx = np.flatnonzero(seeds["repeated"])
            idx = idx[np.argsort(seeds["source"][idx], kind="stable")]
            first, last = (
                idx[bounds]
                for bounds in _find_seed_runs(seeds["source"][idx], seeds["place"][idx])
            )
            idx = first[
                seeds["place"][last] - seeds["place"][first]
                >= _min_seed_span(min_words)
            ]
            yield pa.record_batch(
                {
                    "piece": chunk["piece"].take(seeds["row"][idx]),
                    "source": seeds["source"][idx],
                }
            )

    def hash_exact_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, seeds in _unpack_seed_index(batches):
            run_hashes = gram_hashes(seeds["seed"].view(np.uint64), run_length).view(
                np.int64
            )
            idx = np.flatnonzero(
                seeds["place"][run_length - 1 :] - seeds["place"][: len(run_hashes)]
                == run_length - 1
            )
            id_columns = {
                name: chunk[name].take(seeds["row"][idx])
                for name in ("doc_id", "piece")
            }
            yield pa.record_batch({**id_columns, "seed": run_hashes[idx]})

    exact_matches = _find_shared_seeds(
        index.mapInArrow(hash_exact_runs, "doc_id long, piece long, seed long")
    ).filter("repeated")
    return (
        index.mapInArrow(find_seed_run_pairs, "piece long, source long")
        .union(exact_matches.select("piece", "source"))
        .distinct()
    )


def _in_passages(chunk: pa.RecordBatch, positions: np.ndarray) -> np.ndarray:
    """Return whether the seed at each position overlaps any of its piece's ``spans``."""
    row_offsets = (
        expand_group_indices(chunk["spans"].value_lengths().fill_null(0).to_numpy())[0]
        << _POSITION_BITS
    )
    starts, ends = (
        np.sort(row_offsets + bounds.to_numpy())
        for bounds in chunk["spans"].flatten().flatten()
    )
    return np.searchsorted(starts, positions + ANCHOR_WORDS) > np.searchsorted(
        ends, positions, "right"
    )


def _find_unresolved_seeds(
    index: DataFrame, passages: DataFrame, min_words: int, n_checked: int
) -> DataFrame:
    """Return seeds with over ``n_checked`` occurrences that may yield a new passage, with neighbours in ``near``.

    A passage only needs to be looked up by its rarest seed not covered by ``passages``. A seed's neighbours therefore
    count only if they are more frequent or already covered, so short common lines are never looked up.
    """
    min_span = _min_seed_span(min_words)

    def select_unresolved(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, seeds in _unpack_seed_index(batches):
            row, position, seed, frequency = (
                seeds[name][seeds["repeated"]]
                for name in ("row", "place", "seed", "holders")
            )
            is_covered = _in_passages(chunk, position)
            rank = np.argsort(np.lexsort((frequency, is_covered)))
            candidates = np.flatnonzero(~is_covered & (frequency > n_checked))
            low, high = (
                np.searchsorted(
                    position, position[candidates] + sign * (min_span + _SEED_STEP)
                )
                for sign in (-1, 1)
            )
            for part in split_by_size(high - low, SEEDS_PER_CHUNK):
                group, local_idx = expand_group_indices(high[part] - low[part])
                query, neighbour = candidates[part][group], low[part][group] + local_idx
                query, neighbour = np.stack([query, neighbour])[
                    :, rank[neighbour] >= rank[query]
                ]
                first, last = _find_seed_runs(query, position[neighbour])
                contains_query = (neighbour[first] <= query[first]) & (
                    query[first] <= neighbour[last]
                )
                first, last = np.stack([first, last])[
                    :,
                    contains_query
                    & (
                        position[neighbour[last]] - position[neighbour[first]]
                        >= min_span
                    ),
                ]
                (group, local_idx), offsets = expand_group_indices(
                    last - first + 1
                ), sizes_to_offsets(last - first + 1).astype(np.int32)
                query, neighbour = query[first], neighbour[first[group] + local_idx]
                id_columns = {
                    name: chunk[name].take(row[query]) for name in ("doc_id", "piece")
                }
                # 32-bit hashes are enough for neighbours: a collision only adds a pair, which the aligner rejects.
                hash_prefixes = seed[neighbour] >> 32
                distances = position[neighbour] - position[query[group]]
                list_columns = {
                    "near": hash_prefixes.astype(np.int32),
                    "places": distances.astype(np.int16),
                }
                list_columns = {
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in list_columns.items()
                }
                yield pa.record_batch(
                    {**id_columns, "seed": seed[query], **list_columns}
                )

    span = struct("first_word", (col("first_word") + col("n_words")).alias("end"))
    with_spans = index.join(
        passages.groupBy("piece").agg(collect_set(span).alias("spans")), "piece", "left"
    )
    return with_spans.mapInArrow(
        select_unresolved,
        "doc_id long, piece long, seed long, near array<int>, places array<short>",
    )


def _find_additional_candidate_pairs(
    index: DataFrame, unresolved: DataFrame, min_words: int, ranks: range
) -> DataFrame:
    """Match ``unresolved`` seeds to earlier sources whose rank is in ``ranks`` and that share enough seeds to chain.

    A seed's earliest source has rank 0. The others get a rank below the seed's occurrence count, derived from the
    piece hash so that it is consistent across all of a piece's seeds.
    """
    hashed_rank = floor(pmod("piece", lit(1 << 32)) / (1 << 32) * col("holders"))
    rank = when(col("piece") == col("source"), 0).otherwise(hashed_rank)
    postings = index.select("doc_id", "piece", inline("seeds")).filter(
        rank.between(ranks[0], ranks[-1])
    )
    postings = postings.select(
        "seed", col("piece").alias("source"), col("doc_id").alias("source_doc_id")
    )
    postings = materialize(
        semi_join_keys(postings, col("seed"), unresolved.select("seed")).distinct()
    )
    hits = lookup_join(unresolved, postings, ["seed"], salt=col("piece")).filter(
        "source_doc_id < doc_id"
    )
    hash_prefixes = transform(
        "seeds.seed", lambda seed: shiftright(seed, 32).cast("int")
    )
    source_seeds = semi_join_keys(
        index.select("piece", hash_prefixes.alias("held")),
        col("piece"),
        postings.select("source"),
    )
    source_seeds = materialize(
        source_seeds.select(
            col("piece").alias("source"), array_distinct("held").alias("held")
        )
    )
    hits = lookup_join(hits, source_seeds, ["source"], salt=col("piece"))

    def compute_span(shared_seeds: Column) -> Column:
        positions = F.filter(
            "places", lambda _, i: array_contains(shared_seeds, col("near")[i])
        )
        return let(positions, lambda values: array_max(values) - array_min(values))

    is_chainable = let(array_intersect("held", "near"), compute_span) >= _min_seed_span(
        min_words
    )
    return hits.filter(is_chainable).select("piece", "source").distinct()


def _extract_passages(
    texts: DataFrame, pairs: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _align_pairs(chunk, min_words, min_identity)

    pieces = semi_join_keys(
        texts, col("piece"), pairs.select(explode(array("piece", "source")))
    )
    pieces = materialize(pieces.dropDuplicates(["piece"]))
    sources = pieces.toDF(
        *(f"source_{name}" for name in pieces.columns)
    ).withColumnRenamed("source_piece", "source")
    # Pairs are small but expensive to align, so set the partition count explicitly rather than by data size.
    repartitioned = pairs.repartition(task_count(pairs.sparkSession), "piece", "source")
    with_text = lookup_join(
        repartitioned, pieces, ["piece"], typical_facts=pairs, salt=col("source")
    )
    text_pairs = lookup_join(
        with_text, sources, ["source"], typical_facts=pairs, salt=col("piece")
    )
    return text_pairs.mapInArrow(
        align_batches,
        f"{_PASSAGE_SCHEMA}, identity double, piece long, first_word long",
    )


def find_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Find passages in documents (``doc_id``, ``text``) that also occur in a document with a smaller id.

    Returns ``doc_id``, the ``version`` hash of its text, ``source_doc_id``, ``start``, ``end``, ``source_start`` and
    ``source_end`` (zero-based code point offsets, end exclusive), ``n_words``, ``n_edits`` and ``identity``, the
    fraction of unedited words. Passages from different sources may overlap.

    Passages are anchored on exact four-word matches, which are at most 20 words apart and span at least
    ``min_words - 16`` words. A passage extends past its outermost anchors only if at most half of the added words
    are edited.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased, and texts are never
    truncated. Null and empty texts have no passages. Rows with a null id are skipped. Rows that share an id are not
    compared with each other, and duplicate rows are reported once. Other columns are ignored. Empty input gives
    empty output.
    """
    lower_bound = 2 * FLANK_WORDS + ANCHOR_WORDS
    if not (lower_bound <= min_words <= PIECE_WORDS and 0 < min_identity <= 1):
        raise ValueError(
            f"min_words must be from {lower_bound} to {PIECE_WORDS}, and min_identity between 0 and 1"
        )

    texts = documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).dropna()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    texts = _pieces(texts, overlap=min_words - 1)
    with session_settings(
        documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS
    ), temporary_steps() as retain:
        with temporary_steps() as retain_index:
            index = retain_index(
                _build_seed_index(texts, n_bytes, min_words, min_identity)
            )
        seen_pairs = materialize(_find_initial_candidate_pairs(index, min_words))
        passages, ranks = retain(
            _extract_passages(texts, seen_pairs, min_words, min_identity)
        ), range(HOLDER_GROWTH_FACTOR)
        while not (
            unresolved := materialize(
                _find_unresolved_seeds(index, passages, min_words, ranks.start)
            )
        ).isEmpty():
            pairs = materialize(
                _find_additional_candidate_pairs(
                    index, unresolved, min_words, ranks
                ).join(seen_pairs, seen_pairs.columns, "anti")
            )
            if not pairs.isEmpty():
                passages = passages.union(
                    retain(_extract_passages(texts, pairs, min_words, min_identity))
                )
            seen_pairs, ranks = seen_pairs.union(pairs), range(
                ranks.stop, ranks.stop * HOLDER_GROWTH_FACTOR
            )
    return passages.drop("piece", "first_word").distinct()


def _align_pairs(
    pairs: pa.RecordBatch, min_words: int, min_identity: float
) -> pa.RecordBatch:
    words = Words(pairs["text"])
    source_words = Words(pairs["source_text"])
    texts, sources = (
        np.split(side.hashes(), side.offsets[1:-1]) for side in (words, source_words)
    )
    matches = [
        (row, passage)
        for row, (text, source) in enumerate(zip(texts, sources))
        for passage in find_shared_passages(text, source, min_words, min_identity)
    ]
    row, start, end, source_start, source_end, edits = (
        np.array([(row, *passage) for row, passage in matches], np.int64)
        .reshape(-1, 6)
        .T
    )

    def to_char_offsets(
        side: Words, offset_col: str, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (starts, ends), piece_offset = (
            side.character_spans(),
            pairs[offset_col].to_numpy()[row],
        )
        return (
            piece_offset + starts[side.offsets[row] + start_word],
            piece_offset + ends[side.offsets[row] + end_word - 1],
        )

    source_range = to_char_offsets(
        source_words, "source_offset", source_start, source_end
    )
    measures = (
        *to_char_offsets(words, "offset", start, end),
        *source_range,
        end - start,
        edits,
    )
    id_columns = {
        name: pairs[name].take(row) for name in ("doc_id", "version", "source_doc_id")
    }
    identity = np.array([passage.identity for _, passage in matches], float)
    piece_columns = {"piece": pairs["piece"].take(row), "first_word": start}
    return pa.record_batch(
        {
            **id_columns,
            **dict(zip(_MEASURES, measures)),
            "identity": identity,
            **piece_columns,
        }
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from document texts, preserving all rows and columns and each passage's first occurrence."""
    join_key = struct(
        col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        "version",
    )
    spans = passages.groupBy(join_key.alias("key")).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return with_spans_replaced(documents, document_key(), spans, "")
