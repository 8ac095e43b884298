"""Build the posting lists of an index segment and intersect them for phrase matching.

Word positions are numbered sequentially across a segment, with one unused position before each text.
"""

import numpy as np
import pyarrow as pa

from hopboard.llm.words import (
    Words,
    expand_group_indices,
    sizes_to_offsets,
    get_binary_buffers,
    split_by_size,
)

# Approximate total number of candidate positions per batch of phrases.
CANDIDATES_AT_ONCE = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_posting_lists(words: Words) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and each term's ascending positions, packed as 32-bit integers."""
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(
        term_ids << _POSITION_BITS | (np.arange(len(term_ids)) + words.owners() + 1)
    )
    offsets = (4 * sizes_to_offsets(np.bincount(term_ids))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(postings.astype("<u4"))]
    return encoded.dictionary, pa.Array.from_buffers(
        pa.binary(), len(encoded.dictionary), buffers
    )


class Segment:
    """A subset of a segment's posting lists, with term ids in input order, and the word count of each text."""

    def __init__(self, posting_lists: pa.Array, n_words: np.ndarray):
        data, offsets = get_binary_buffers(posting_lists)
        self.positions = data.view("<u4").astype(np.int64)
        self.offsets = offsets // 4
        self.sizes = np.diff(self.offsets)
        self.terms = np.repeat(np.arange(len(posting_lists)), self.sizes)
        self.n_words = n_words
        self.text_starts = sizes_to_offsets(n_words + 1) + 1
        self._postings = np.append(
            self.terms << _POSITION_BITS | self.positions, np.iinfo(np.int64).max
        )

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence at or after the given position.

        If there is no such occurrence, the distance extends past the end of the segment.
        """
        search_keys = terms << _POSITION_BITS | positions
        return (
            self._postings[np.searchsorted(self._postings, search_keys)] - search_keys
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1


def _extract_phrases(
    items: Segment, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, length and terms of each distinct window with no missing terms.

    Short windows are padded by repeating their last term.
    """
    term_at = np.full(items.text_starts[-1], -1)
    term_at[items.positions] = items.terms
    lengths = items.n_words.clip(max=window)
    item, offset = expand_group_indices(
        np.where(lengths > 0, items.n_words - lengths + 1, 0)
    )
    terms = term_at[
        (items.text_starts[item] + offset)[:, None]
        + np.minimum(np.arange(window), lengths[item, None] - 1)
    ]
    phrases = np.unique(
        np.column_stack([item, lengths[item], terms])[(terms >= 0).all(axis=1)], axis=0
    )
    return phrases[:, 0], phrases[:, 1], phrases[:, 2:]


def _find_occurrences(
    corpus: Segment, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase, start and end of every occurrence.

    Intersects the offset-adjusted posting lists, shortest first.
    """
    rarity_order = np.minimum(
        np.argsort(corpus.sizes[terms], axis=1), lengths[:, None] - 1
    )
    rarest_terms = terms[np.arange(len(terms)), rarity_order[:, 0]]
    phrase, candidate_idx = expand_group_indices(
        corpus.sizes[rarest_terms] * (slop + 1)
    )
    anchors = corpus.positions[
        corpus.offsets[rarest_terms[phrase]] + candidate_idx // (slop + 1)
    ]
    start = (anchors - rarity_order[phrase, 0] - candidate_idx % (slop + 1)).clip(min=0)
    for offsets in rarity_order.T[1:]:
        offset = offsets[phrase]
        within_slop = corpus.distance(terms[phrase, offset], start + offset) <= slop
        phrase = phrase[within_slop]
        start = start[within_slop]

    # Every term is now within slop of its expected position. Verify the term order and compute the end position.
    skipped = np.where(corpus.distance(terms[phrase, 0], start) == 0, 0, slop + 1)
    for offset in range(1, terms.shape[1]):
        gap = corpus.distance(terms[phrase, offset], start + offset + skipped).clip(
            max=slop + 1
        )
        skipped += np.where(offset < lengths[phrase], gap, 0)
    end = start + lengths[phrase] + skipped
    is_match = (skipped <= slop) & (corpus.text_at(start) == corpus.text_at(end - 1))
    return phrase[is_match], start[is_match], end[is_match]


def _merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent spans within each group. Returns three rows: group, start and end."""
    starts = np.sort(groups << _POSITION_BITS | starts)
    ends = np.sort(groups << _POSITION_BITS | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack(
        [starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK]
    )


def match(
    corpus: Segment, items: Segment, window: int, slop: int
) -> tuple[np.ndarray, ...]:
    """Find the corpus spans covered by matches of each item's windows.

    Returns the text, item, exact-match flag, and start and end word offsets of each span.
    Both segments must use the same term ids.
    """
    item, lengths, terms = _extract_phrases(items, window)
    spans = [np.empty((3, 0), np.int64)]
    for batch in split_by_size(
        corpus.sizes[terms].min(axis=1) * (slop + 1), CANDIDATES_AT_ONCE
    ):
        phrase, start, end = _find_occurrences(
            corpus, terms[batch], lengths[batch], slop
        )
        spans.append(
            _merge_spans(
                2 * item[batch][phrase] + (end - start == lengths[batch][phrase]),
                start,
                end,
            )
        )
    group, start, end = _merge_spans(*np.hstack(spans))
    text_idx = corpus.text_at(start)
    return (
        text_idx,
        group // 2,
        group % 2 == 1,
        start - corpus.text_starts[text_idx],
        end - corpus.text_starts[text_idx],
    )
