"""Find repeated word n-grams in a corpus without shuffling one row per word.

Each *block* of texts packs its seeds (n-gram hashes) into one binary payload per hash bucket, at twelve bytes per
seed. Each bucket keeps the seeds that occur more than once, and only those are exploded into rows.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hopboard.llm.words import (
    Words,
    expand_group_indices,
    gram_hashes,
    sizes_to_offsets,
    get_binary_buffers,
    iter_text_chunks,
)
from hopboard.session import task_count

# Approximate bytes of input text per hash bucket.
BUCKET_BYTES = 8 << 20

# A seed and its index within its block.
_OCCURRENCE_DTYPE = np.dtype([("seed", "<i8"), ("at", "<u4")])


def _pack_occurrences(occurrences: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        (offsets * _OCCURRENCE_DTYPE.itemsize).astype(np.int32),
        occurrences.tobytes(),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_occurrences(payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(payloads.combine_chunks())
    return data.view(_OCCURRENCE_DTYPE), offsets // _OCCURRENCE_DTYPE.itemsize


def _partition_seeds(
    chunk: pa.RecordBatch, chunk_id: str, ngram_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a block's seeds into one packed row per non-empty bucket.

    One row also stores the block's ``pieces`` and its ``surplus``: the occurrences of each seed beyond the first
    two. Two are enough to detect a repeat, and the cap prevents hot seeds from skewing their buckets.
    """
    words = Words(chunk["text"])
    ngram_counts = (words.counts - ngram_size + 1).clip(min=0)
    if not ngram_counts.any():
        return
    row_idx, position = expand_group_indices(ngram_counts)
    seeds = gram_hashes(words.hashes(), ngram_size)[words.offsets[row_idx] + position]
    order = np.argsort(seeds, kind="stable")
    occurrences = np.empty(len(seeds), _OCCURRENCE_DTYPE)
    seeds, within_cap = seeds[order], np.ones(len(seeds), bool)
    occurrences["seed"], occurrences["at"] = seeds.view(np.int64), order
    within_cap[2:] = seeds[2:] != seeds[:-2]
    bucket_ids, sizes = np.unique(
        (seeds[within_cap] >> 32).astype(np.int64) * n_buckets >> 32, return_counts=True
    )

    pieces = (
        np.stack([chunk["doc_id"].to_numpy(), chunk["piece"].to_numpy(), ngram_counts])
        .astype("<i8")
        .tobytes()
    )
    block_id = int.from_bytes(
        blake2b(chunk_id.encode() + pieces, digest_size=8).digest(), signed=True
    )
    metadata_idx = pa.array(
        np.zeros_like(bucket_ids),
        mask=np.arange(len(bucket_ids)) != block_id % len(bucket_ids),
    )
    yield pa.record_batch(
        {
            "bucket": bucket_ids,
            "block": np.full_like(bucket_ids, block_id),
            "seeds": _pack_occurrences(
                occurrences[within_cap], sizes_to_offsets(sizes)
            ),
            "surplus": pa.array([occurrences[~within_cap].tobytes()]).take(
                metadata_idx
            ),
            "pieces": pa.array([pieces]).take(metadata_idx),
        }
    )


def _filter_recurring_seeds(bucket: pa.Table) -> pa.Table:
    occurrences, offsets = _unpack_occurrences(bucket["seeds"])
    _, seed_idx, seed_counts = np.unique(
        occurrences["seed"], return_inverse=True, return_counts=True
    )
    is_recurring = seed_counts[seed_idx] > 1
    return bucket.drop_columns("seeds").append_column(
        "seeds",
        _pack_occurrences(
            occurrences[is_recurring], sizes_to_offsets(is_recurring)[offsets]
        ),
    )


def _explode_occurrences(block: pa.Table) -> pa.Table:
    doc_ids, pieces, ngram_counts = np.frombuffer(
        block["pieces"].drop_null()[0].as_py(), "<i8"
    ).reshape(3, -1)
    occurrences = np.concatenate(
        [
            _unpack_occurrences(block[name].drop_null())[0]
            for name in ("seeds", "surplus")
        ]
    )
    order = np.argsort(occurrences["at"])
    row_idx, position = (
        indices[occurrences["at"][order]]
        for indices in expand_group_indices(ngram_counts)
    )
    id_columns = {"doc_id": doc_ids[row_idx], "piece": pieces[row_idx]}
    return pa.table(
        {
            **id_columns,
            "place": position.astype(np.int32),
            "seed": occurrences["seed"][order],
        }
    )


def find_recurring_seeds(texts: DataFrame, n_bytes: int, ngram_size: int) -> DataFrame:
    """Find all occurrences of the n-grams of ``ngram_size`` words that appear more than once in ``texts``.

    ``texts`` has ``doc_id``, ``offset``, ``piece`` and ``text``; ``n_bytes`` is its approximate text size. Returns
    ``doc_id``, ``piece``, ``place`` (the n-gram's word offset within the piece) and ``seed`` (the n-gram's hash).
    """
    n_buckets = max(task_count(texts.sparkSession), n_bytes // BUCKET_BYTES)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, chunk in enumerate(iter_text_chunks(batches)):
            yield from _partition_seeds(
                chunk,
                f"{TaskContext.get().partitionId()} {chunk_idx}",
                ngram_size,
                n_buckets,
            )

    # Sort so that a retried task produces the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "offset", "piece")
    packed = sorted_texts.mapInArrow(
        pack_partition,
        "bucket long, block long, seeds binary, surplus binary, pieces binary",
    )
    recurring = (
        packed.groupBy("bucket")
        .applyInArrow(_filter_recurring_seeds, packed.schema)
        .drop("bucket")
    )
    return recurring.groupBy("block").applyInArrow(
        _explode_occurrences, "doc_id long, piece long, place int, seed long"
    )
