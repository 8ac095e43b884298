"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. Tokens are
counted by 64-bit hash across all training texts. The network in :mod:`hopboard.llm.gru` predicts the most frequent
tokens directly. All others share one class, within which probabilities follow add-one smoothed counts, so the
vocabulary is open and grows with the corpus.

Training runs for one epoch. Each task runs gradient descent on its own partition, and parameters are averaged
across tasks after each of a few rounds. A failed task only has to reprocess its own partition.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from hopboard.llm.gru import (
    LEARNING_RATE,
    RARE_TOKEN,
    Trainer,
    init_parameters,
    log_likelihoods,
)
from hopboard.llm.words import NON_SPACE, Words, sizes_to_offsets, iter_text_chunks
from hopboard.operators.skew import lookup_join
from hopboard.session import task_count
from hopboard.storage import materialize

END_TOKEN = 0
AVERAGING_ROUNDS = 3
# How much encoded text a task buffers before running the network, at two bytes per token.
BUFFER_BYTES = 24 << 20
# Maximum number of token counts to broadcast. The remaining counts are looked up with a join.
MAX_COMMON_WORDS = 1 << 19
# A task merges its partial counts once they exceed this many entries, and flushes if over half as many remain.
TALLY_ENTRIES = 1 << 21


class CommonWords(NamedTuple):
    """The sorted ``hashes`` of the most frequent tokens, with their ``counts`` and network token IDs (``numbers``)."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray


class LanguageModel(NamedTuple):
    """Training token ``counts`` (``token``, ``count``), corpus and vocabulary sizes, and the trained network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonWords
    parameters: np.ndarray


class _EncodedBatch(NamedTuple):
    """Input ``rows`` with their ``lengths`` in tokens, and the hash, ID and count of each token.

    Tokens outside the common vocabulary have ID ``RARE_TOKEN`` and count 0.
    """

    rows: pa.RecordBatch
    lengths: np.ndarray
    tokens: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the number of tokens in each text."""
    words = Words(texts, NON_SPACE)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        totals = partial_counts.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return pa.table({"token": totals["token"], "count": totals["count_sum"]})

    buffer = pa.table({"token": np.empty(0, np.int64), "count": np.empty(0, np.int64)})
    for chunk in iter_text_chunks(batches):
        tokens, counts = np.unique(_tokenize(chunk["text"])[0], return_counts=True)
        buffer = pa.concat_tables(
            [buffer, pa.table({"token": tokens, "count": counts})]
        )
        if (
            len(buffer) > TALLY_ENTRIES
            and len(buffer := merge_counts(buffer)) > TALLY_ENTRIES // 2
        ):
            yield from buffer.to_batches()
            buffer = buffer.schema.empty_table()
    yield from merge_counts(buffer).to_batches()


def _select_common_words(counts: DataFrame, max_words: int) -> CommonWords:
    """Select the most frequent tokens, using the lowest count threshold that keeps at most ``max_words``."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*"))
        .orderBy(desc("count"))
        .limit(max_words)
        .toArrow()
    )
    count_values, bin_sizes = (column.to_numpy() for column in histogram.columns)
    min_count = int(
        count_values[np.cumsum(bin_sizes) <= max_words].min(
            initial=np.iinfo(np.int64).max
        )
    )
    common_counts = counts.where(col("count") >= min_count).toArrow().sort_by("token")
    hashes, frequencies = (column.to_numpy() for column in common_counts.columns)
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    return CommonWords(hashes, frequencies, ranks.clip(max=RARE_TOKEN).astype(np.int16))


def _add_one_smoothed_counts(
    vocabulary: CommonWords, n_tokens: int, n_distinct: int
) -> tuple[np.ndarray, int]:
    """Return add-one counts for the network's tokens in ID order, and the total for the rest plus one unknown word."""
    frequent_counts = -np.sort(-vocabulary.counts)[:RARE_TOKEN] + 1
    return frequent_counts, n_tokens + n_distinct + 1 - int(frequent_counts.sum())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: CommonWords
) -> Iterator[_EncodedBatch]:
    hash_index = pd.Index(vocabulary.hashes)
    token_ids = np.append(vocabulary.numbers, np.int16(RARE_TOKEN))
    counts = np.append(vocabulary.counts, 0)
    for chunk in iter_text_chunks(batches):
        tokens, lengths = _tokenize(chunk["text"])
        indices = hash_index.get_indexer(tokens)
        yield _EncodedBatch(chunk, lengths, tokens, token_ids[indices], counts[indices])


def _buffer_batches(pieces: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Buffer tuples of arrays and yield them transposed, so that the network has enough text for full batches."""
    buffer, buffered_bytes = [], 0
    for piece in pieces:
        buffer.append(piece)
        if (
            buffered_bytes := buffered_bytes + sum(array.nbytes for array in piece)
        ) >= BUFFER_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _weighted_mean(copies: pa.Table) -> pa.Table:
    values = np.frombuffer(b"".join(copies["values"].to_pylist()), np.float32).reshape(
        len(copies), -1
    )
    mean = np.average(values, axis=0, weights=copies["seen"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"part": copies["part"][:1], "values": [mean.tobytes()]})


def _train_and_average(
    texts: DataFrame,
    vocabulary: CommonWords,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one model replica per partition and average their parameters, weighted by token count.

    The parameters are split into one shard per task, so all replicas of a shard add up to the size of one model.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (*vocabulary, parameters)
    )
    num_tasks = task_count(texts.sparkSession)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocabulary_fields, initial_parameters = broadcast_model.value
        trainer = Trainer(initial_parameters, learning_rate)
        n_tokens = 0
        encoded_batches = (
            (batch.numbers, batch.lengths)
            for batch in _encode_batches(batches, CommonWords(*vocabulary_fields))
        )
        for token_ids, lengths in _buffer_batches(encoded_batches):
            trainer.learn(np.concatenate(token_ids), np.concatenate(lengths))
            n_tokens += sum(map(len, token_ids))
        if n_tokens:
            shards = [
                shard.tobytes()
                for shard in np.array_split(
                    trainer.parameters, min(num_tasks, len(initial_parameters))
                )
            ]
            yield pa.record_batch(
                {
                    "part": np.arange(len(shards)),
                    "values": shards,
                    "seen": np.full(len(shards), n_tokens),
                }
            )

    shards_df = texts.coalesce(num_tasks).mapInArrow(
        train_partition, "part long, values binary, seen long"
    )
    averaged_shards = (
        shards_df.groupBy("part")
        .applyInArrow(_weighted_mean, "part long, values binary")
        .toArrow()
    )
    broadcast_model.destroy()
    parameter_bytes = b"".join(averaged_shards.sort_by("part")["values"].to_pylist())
    return np.frombuffer(parameter_bytes, np.float32) if parameter_bytes else parameters


def train(
    documents_df: DataFrame,
    averagings: int = AVERAGING_ROUNDS,
    common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train on the full ``text`` of every row. Null texts are treated as empty, and rows are not deduplicated.

    Empty input produces a model with no vocabulary that assigns probability 1 to every text.
    """
    texts_df = documents_df.select(col("text").cast("string"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token long, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocabulary = _select_common_words(counts_df, common_words)
    parameters = init_parameters(
        *_add_one_smoothed_counts(vocabulary, n_tokens, n_distinct)
    )
    for round_index in range(averagings):
        round_df = texts_df.where(
            pmod(xxhash64("text"), lit(averagings)) == round_index
        )
        parameters = _train_and_average(
            round_df,
            vocabulary,
            parameters,
            LEARNING_RATE * (1 - round_index / averagings),
        )
    return LanguageModel(counts_df, n_tokens, n_distinct, vocabulary, parameters)


def _sum_log_counts(piece: _EncodedBatch) -> pa.RecordBatch:
    """Sum log10(count + 1) over each text's common words, and list the tokens that still need a lookup join."""
    log_counts = np.log10(piece.counts + 1)
    is_rare = piece.numbers == RARE_TOKEN
    text_offsets = sizes_to_offsets(piece.lengths)[:-1]
    unlisted_offsets = sizes_to_offsets(
        np.add.reduceat(piece.counts == 0, text_offsets, dtype=np.int64)
    ).astype(np.int32)
    columns = {
        "doc_id": piece.rows["doc_id"],
        "n_tokens": piece.lengths,
        "n_rare": np.add.reduceat(is_rare, text_offsets, dtype=np.int64),
        "all_logs": np.add.reduceat(log_counts, text_offsets),
        "rare_logs": np.add.reduceat(log_counts * is_rare, text_offsets),
        "unlisted": pa.ListArray.from_arrays(
            unlisted_offsets, piece.tokens[piece.counts == 0]
        ),
    }
    # Copy so that the input batch can be freed: its IDs share a buffer with the texts.
    return pa.concat_batches([pa.record_batch(columns)])


def score(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under
    an add-one smoothed unigram model) and ``score`` (log10 probability under the recurrent model). A null text is
    treated as empty, so it has only the end token. Each input row produces one output row, even if its ID is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
        (*model.common, model.parameters)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocabulary_fields, parameters = broadcast_model.value
        encoded_batches = _encode_batches(batches, CommonWords(*vocabulary_fields))
        for token_ids, stats_batches in _buffer_batches(
            (batch.numbers, _sum_log_counts(batch)) for batch in encoded_batches
        ):
            stats = pa.concat_batches(stats_batches)
            log_probs = log_likelihoods(
                parameters, np.concatenate(token_ids), stats["n_tokens"].to_numpy()
            )
            yield stats.append_column("network", pa.array(log_probs / math.log(10)))

    stats_schema = "n_tokens long, n_rare long, all_logs double, rare_logs double"
    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    partial_scores_df = texts_df.mapInArrow(
        score_batches,
        f"doc_id long, {stats_schema}, unlisted array<long>, network double",
    )
    partial_scores_df = partial_scores_df.withColumns(
        {"row": monotonically_increasing_id(), "n_unlisted": size("unlisted")}
    )
    partial_scores_df = materialize(partial_scores_df)
    matched_df = lookup_join(
        partial_scores_df.select("row", explode("unlisted").alias("token")),
        model.counts,
        ["token"],
    )
    matched_df = matched_df.groupBy("row").agg(
        count("*").alias("n_found"), F.sum(log10(col("count") + 1)).alias("logs")
    )

    frequent_counts, rare_count = _add_one_smoothed_counts(
        model.common, model.n_tokens, model.n_distinct
    )
    n_tokens = col("n_tokens")
    matched_log_sum = coalesce("logs", lit(0.0))
    return partial_scores_df.join(matched_df, "row", "left").select(
        "doc_id",
        n_tokens,
        (n_tokens - col("n_unlisted") + coalesce("n_found", lit(0))).alias("n_known"),
        (
            col("all_logs")
            + matched_log_sum
            - n_tokens * math.log10(frequent_counts.sum() + rare_count)
        ).alias("base_score"),
        (
            col("network")
            + col("rare_logs")
            + matched_log_sum
            - col("n_rare") * math.log10(rare_count)
        ).alias("score"),
    )
