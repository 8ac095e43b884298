"""DartMinHash signatures (Christiani, 2020) and exact Jaccard similarities for weighted shingle sets."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hopboard.llm.words import (
    NON_SPACE,
    Words,
    expand_group_indices,
    find_sorted,
    gram_hashes,
    mix64,
    sizes_to_offsets,
)

SHINGLE_WORDS = 5
# Number of shared shingles per block of the matrix product.
SLAB_SIZE = 2048
# The Poisson(1) CDF, scaled to 53-bit integers.
_DARTS_PER_REGION = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(17)]) * 2.0**53
).astype(np.uint64)


def shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled shingle weights, so that one repeated line cannot dominate a text."""
    return 1 + np.log(counts)


class Shingles(NamedTuple):
    """Sorted shingle ``hashes`` and their ``counts`` per text. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Shingles":
        """Shingle each text. Short texts are padded to one shingle; texts without words get one from their punctuation."""
        words = Words(texts)
        starts = sizes_to_offsets(words.counts.clip(min=SHINGLE_WORDS))
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.arange(words.offsets[-1])
            + np.repeat((starts - words.offsets)[:-1], words.counts)
        ] = words.hashes()
        wordless_idx = np.flatnonzero(words.counts == 0)
        punctuation = Words(texts.take(wordless_idx), NON_SPACE)
        np.add.at(
            padded, starts[wordless_idx][punctuation.owners()], punctuation.hashes()
        )

        grams = gram_hashes(padded, SHINGLE_WORDS)
        sorted_hashes = np.concatenate(
            [
                np.sort(grams[a : b - SHINGLE_WORDS + 1])
                for a, b in zip(starts, starts[1:])
            ]
        )
        bounds = sizes_to_offsets(np.diff(starts) - SHINGLE_WORDS + 1)
        is_run_start = np.ones(len(sorted_hashes) + 1, bool)
        is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            sorted_hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self) -> np.ndarray:
        return np.add.reduceat(shingle_weights(self.counts), self.offsets[:-1])


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11) / 2.0**53


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of each dart below its element's weight and rank limit.

    Each element's weight-rank plane is divided into unit regions. A region's Poisson-distributed darts depend
    only on hashes of the element and the region, so they are consistent across sets.
    """
    widths = np.ceil(weights).astype(np.int64)
    element_idx, region_offset = expand_group_indices(
        widths * np.ceil(rank_limits).astype(np.int64)
    )
    row, column = np.divmod(region_offset, widths[element_idx])
    region_hashes = mix64(elements[element_idx] ^ (row << 32 | column).view(np.uint64))
    region_idx, dart_idx = expand_group_indices(
        np.searchsorted(_DARTS_PER_REGION, region_hashes >> 11, "right")
    )
    darts = mix64(region_hashes[region_idx] + dart_idx.view(np.uint64))
    ranks = row[region_idx] + _to_unit_interval(darts)
    within_limit = np.flatnonzero(ranks < rank_limits[element_idx[region_idx]])
    region_idx = region_idx[within_limit]
    ranks = ranks[within_limit]
    darts = mix64(darts[within_limit])
    within_weight = (
        column[region_idx] + _to_unit_interval(darts) < weights[element_idx[region_idx]]
    )
    return (
        element_idx[region_idx[within_weight]],
        ranks[within_weight],
        mix64(darts[within_weight]),
    )


def compute_minhash_signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return each text's lowest-ranked dart in each of k = ``num_hashes`` buckets, in O(shingles + k log k) per text.

    Two texts collide in a bucket with probability equal to their weighted Jaccard similarity, independently of
    the other buckets. Texts with an empty bucket are retried with double the rank limit.
    """
    text_idx = shingles.owners()
    weights = shingle_weights(shingles.counts)
    rank_limits = num_hashes * (math.log(num_hashes) + 3) / shingles.totals()
    min_ranks = np.full(len(rank_limits) * num_hashes, np.inf)
    signatures = np.zeros(len(rank_limits) * num_hashes, np.uint64)
    while (
        has_empty_bucket := np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
    ).any():
        active = np.flatnonzero(has_empty_bucket[text_idx])
        element_idx, ranks, darts = _generate_darts(
            shingles.hashes[active], weights[active], rank_limits[text_idx[active]]
        )
        buckets = text_idx[active[element_idx]] * num_hashes + (
            darts % num_hashes
        ).view(np.int64)
        np.minimum.at(min_ranks, buckets, ranks)
        is_min = ranks == min_ranks[buckets]
        signatures[buckets[is_min]] = darts[is_min]
        rank_limits = 2 * rank_limits
    return signatures.reshape(-1, num_hashes)


def paired_jaccard_similarities(left: Shingles, right: Shingles) -> np.ndarray:
    """Return the weighted Jaccard similarities of corresponding texts in ``left`` and ``right``."""
    intersection = np.zeros(len(left.offsets) - 1)
    for i in range(len(intersection)):
        left_slice = slice(*left.offsets[i : i + 2])
        right_slice = slice(*right.offsets[i : i + 2])
        indices = find_sorted(right.hashes[right_slice], left.hashes[left_slice])
        intersection[i] = shingle_weights(
            np.minimum(left.counts[left_slice], right.counts[right_slice][indices])[
                indices >= 0
            ]
        ).sum()
    return intersection / (left.totals() + right.totals() - intersection)


def jaccard_similarity_matrix(shingles: Shingles) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix. Only off-diagonal entries are meaningful.

    The n-th occurrence of a shingle is a separate feature carrying its marginal weight. The minimum of two
    weights is then a sum over shared features, which can be computed as a matrix product.
    """
    shingle_idx, occurrence = expand_group_indices(shingles.counts)
    _, feature_idx, doc_freq = np.unique(
        shingles.hashes[shingle_idx] ^ mix64(occurrence),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = doc_freq[feature_idx] > 1
    columns = np.unique(feature_idx[is_shared], return_inverse=True)[1]
    rows = shingles.owners()[shingle_idx[is_shared]]
    occurrence = occurrence[is_shared]
    values = np.sqrt(
        shingle_weights(occurrence + 1)
        - np.where(occurrence > 0, shingle_weights(occurrence.clip(min=1)), 0)
    )

    totals = shingles.totals()
    intersection = np.zeros((len(totals), len(totals)))
    num_features = columns.max(initial=-1) + 1
    for block_start in range(0, num_features, SLAB_SIZE):
        in_block = (block_start <= columns) & (columns < block_start + SLAB_SIZE)
        block = np.zeros((len(totals), min(SLAB_SIZE, num_features - block_start)))
        block[rows[in_block], columns[in_block] - block_start] = values[in_block]
        intersection += block @ block.T
    return intersection / (totals[:, None] + totals - intersection)
