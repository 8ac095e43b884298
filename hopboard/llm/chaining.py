"""Find passages shared by two sequences of word hashes by chaining exact matches and aligning the gaps."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import product
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from hopboard.llm.words import expand_group_indices, gram_hashes

ANCHOR_WORDS = 4
# Penalty per skipped word in either text. Each matched word adds 1 to the chain score.
GAP_COST = 0.25
# A longer gap between two matches is treated as new content rather than an edit, and ends the passage.
MAX_GAP_WORDS = 20
# Maximum extension beyond a passage's outermost matches, in addition to any shortfall from the minimum length.
FLANK_WORDS = 8

_START = attrgetter("start")
_END = attrgetter("end")
# A scored match: (end, source end, length, best chain score, match index).
_ChainLink = tuple[int, int, int, float, int]


class Match(NamedTuple):
    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned word ranges in both texts, with the number of insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over (score, label) entries."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        tree, index = self._tree, index + 1
        while index < len(tree) and tree[index] < entry:
            tree[index] = entry
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        tree, best = self._tree, self._tree[0]
        while prefix_length:
            if tree[prefix_length] > best:
                best = tree[prefix_length]
            prefix_length &= prefix_length - 1
        return best


def _find_match_ends(
    text_ids: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs where two sequences of positive IDs match but their next elements do not."""
    base = max(text_ids.max(), source_ids.max()) + 2
    text_keys = text_ids * base + np.append(text_ids[1:], 0)
    source_keys = source_ids * base + np.append(source_ids[1:], base - 1)
    # searchsorted is several times faster when the lookup keys are sorted.
    source_order = np.argsort(source_keys)
    text_order = np.argsort(text_keys)
    text_ids = text_ids[text_order]
    text_keys = text_keys[text_order]
    bounds = np.searchsorted(
        source_keys[source_order],
        [text_ids * base, text_keys + 1, text_keys, (text_ids + 1) * base],
    )
    low, high = bounds.reshape(2, -1)
    group, offset = expand_group_indices(high - low)
    return text_order[group % len(text_ids)], source_order[low[group] + offset]


def _find_maximal_matches(text: np.ndarray, source: np.ndarray) -> list[Match]:
    """Return the maximal exact matches of at least ``ANCHOR_WORDS`` words on every diagonal, sorted by start.

    Only endpoints are enumerated, so two periodic runs cost one match per diagonal, not one per pair of words.
    """
    text_grams = gram_hashes(text, ANCHOR_WORDS)
    source_grams = gram_hashes(source, ANCHOR_WORDS)
    if not len(text_grams) or not len(source_grams):
        return []
    gram_ids = (
        np.unique(np.concatenate([text_grams, source_grams]), return_inverse=True)[1]
        + 1
    )
    text_grams, source_grams = gram_ids[: len(text_grams)], gram_ids[len(text_grams) :]
    last, source_last = _find_match_ends(text_grams, source_grams)
    reversed_last, source_reversed_last = _find_match_ends(
        text_grams[::-1], source_grams[::-1]
    )
    first = len(text_grams) - 1 - reversed_last
    source_first = len(source_grams) - 1 - source_reversed_last
    start_order = np.lexsort((first, source_first - first))
    end_order = np.lexsort((last, source_last - last))
    lengths = last[end_order] - first[start_order] + ANCHOR_WORDS
    matches = np.column_stack([first[start_order], source_first[start_order], lengths])
    return list(
        map(
            Match._make, matches[np.argsort(first[start_order], kind="stable")].tolist()
        )
    )


def _is_covered(passages: list[Passage], start: int, end: int) -> bool:
    """Return whether any passage contains the range. ``passages`` must be sorted and maximal."""
    index = bisect_right(passages, start, key=_START)
    return index > 0 and passages[index - 1].end >= end


def _add_maximal_passage(passages: list[Passage], candidate: Passage) -> None:
    """Insert ``candidate`` in sorted order unless it is already covered, replacing any passages it contains."""
    if not _is_covered(passages, candidate.start, candidate.end):
        first = bisect_left(passages, candidate.start, key=_START)
        passages[first : bisect_right(passages, candidate.end, first, key=_END)] = [
            candidate
        ]


def _drop_redundant_passages(passages: list[Passage]) -> list[Passage]:
    """Drop maximal passages covered by the union of their neighbours, such as the shifts of a periodic run."""
    retained = []
    for passage in passages:
        if len(retained) > 1 and passage.start < retained[-2].end:
            retained.pop()
        retained.append(passage)
    return retained


def _chaining_gain(prev_link: _ChainLink, next_match: Match, max_gap: int) -> float:
    """Return the score ``next_match`` gains by extending the chain at ``prev_link``, allowing any partial overlap."""
    (end, source_end, length, score, _), (start, source_start, next_length) = (
        prev_link,
        next_match,
    )
    gap = start - end
    source_gap = source_start - source_end
    smaller_gap, larger_gap = (
        (gap, source_gap) if gap < source_gap else (source_gap, gap)
    )
    overlap = -smaller_gap if smaller_gap < 0 else 0
    if larger_gap + overlap > max_gap or overlap >= length or overlap >= next_length:
        return 0
    return score - overlap - GAP_COST * (gap + source_gap + 2 * overlap)


def build_chains(
    matches: list[Match], max_gap: int | None = None, lead: int = 0
) -> Iterator[list[Match]]:
    """Group matches sorted by start into collinear chains in O(n log n), yielding the highest score first.

    The gap cost is linear, so it separates into one term per match. The earlier match's term is stored in a
    Fenwick tree keyed by its source end. Adjacent matches may overlap by fewer than ``ANCHOR_WORDS`` words.
    If the tree's best predecessor is not within ``max_gap``, fall back to the latest matches on nearby diagonals.
    A chain that branches off a higher-scoring one shares its matches in the ``lead`` words before the branch.
    """
    max_overlap = ANCHOR_WORDS - 1
    ends = [
        (start + length, source_start + length)
        for start, source_start, length in matches
    ]
    source_ends = sorted(source_end for _, source_end in ends)
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    diagonals = sorted({source_start - start for start, source_start, _ in matches})
    # Track the two most recent links on each diagonal.
    recent_links = [None] * (2 * len(diagonals))
    tree = MaxFenwickTree(len(matches))
    links = []
    predecessors = []
    for match_idx, match in enumerate(matches):
        (start, source_start, length), (end, source_end) = match, ends[match_idx]
        while ends[pending[-1]][0] - max_overlap <= start:
            ready_end, ready_source_end, _, score, ready_idx = links[pending.pop()]
            adjusted_score = score + GAP_COST * (ready_end + ready_source_end)
            tree.offer(
                bisect_right(source_ends, ready_source_end) - 1,
                (adjusted_score, ready_idx),
            )
        adjusted_score, prev_idx = tree.best(
            bisect_right(source_ends, source_start + max_overlap)
        )
        gain = adjusted_score - GAP_COST * (start + source_start)
        diagonal = source_start - start
        if max_gap is not None and (
            gain <= 0 or _chaining_gain(links[prev_idx], match, max_gap) <= 0
        ):
            low, high = bisect_left(diagonals, diagonal - max_gap), bisect_right(
                diagonals, diagonal + max_gap
            )
            candidates = [
                (_chaining_gain(link, match, max_gap), link[-1])
                for link in filter(None, recent_links[2 * low : 2 * high])
                if start - max_gap <= link[0] < end and link[1] < source_end
            ]
            gain, prev_idx = max(candidates) if candidates else (0, -1)
        links.append(
            (end, source_end, length, length + gain if gain > 0 else length, match_idx)
        )
        predecessors.append(prev_idx if gain > 0 else -1)
        slot = 2 * bisect_left(diagonals, diagonal)
        recent_links[slot], recent_links[slot + 1] = recent_links[slot + 1], links[-1]

    visited = {-1}
    for link_idx in sorted(range(len(matches)), key=lambda i: -links[i][3]):
        chain = []
        while link_idx not in visited:
            visited.add(link_idx)
            chain.append(matches[link_idx])
            link_idx = predecessors[link_idx]
        if chain:
            branch_start = chain[-1].start
            while link_idx >= 0 and branch_start - chain[-1].start < lead:
                chain.append(matches[link_idx])
                link_idx = predecessors[link_idx]
            yield chain[::-1]


def edit_distance_matrix(left: list[int], right: list[int]) -> list[list[int]]:
    """Return the Levenshtein distances between all prefixes of two short sequences."""
    distances = [list(range(len(right) + 1))]
    for left_word in left:
        prev_row, row = distances[-1], [len(distances)]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        distances.append(row)
    return distances


def _count_gap_edits(
    text: np.ndarray, source: np.ndarray, left: Match, right: Match
) -> float:
    overlap = max(0, left.end - right.start, left.source_end - right.source_start)
    gap = text[left.end : right.start + overlap]
    source_gap = source[left.source_end : right.source_start + overlap]
    return (
        math.inf
        if max(len(gap), len(source_gap)) > MAX_GAP_WORDS
        else edit_distance_matrix(gap.tolist(), source_gap.tolist())[-1][-1]
    )


def _align_flanks(
    text: np.ndarray, source: np.ndarray, width: int
) -> list[tuple[int, int, int]]:
    """Return (text length, source length, edits) for prefix alignments that are at most half edits, best first."""
    text_words, source_words = text[:width].tolist(), source[:width].tolist()
    shared_positions = [
        i for i, word in enumerate(text_words, 1) if word in source_words
    ]
    if not shared_positions:
        return [(0, 0, 0)]
    text_words = text_words[
        : max(
            (i for count, i in enumerate(shared_positions, 1) if i <= 2 * count),
            default=0,
        )
    ]
    ends = [
        (i, j)
        for i, word in enumerate(text_words, 1)
        for j, source_word in enumerate(source_words, 1)
        if word == source_word
    ]
    distances = edit_distance_matrix(text_words, source_words) if ends else [[0]]
    flanks = [
        (i, j, distances[i][j])
        for i, j in [(0, 0), *ends]
        if 4 * distances[i][j] <= i + j
    ]
    return sorted(flanks, key=lambda flank: 4 * flank[2] - flank[0] - flank[1])


def _generate_extensions(
    text: np.ndarray, source: np.ndarray, core: Passage, width: int
) -> Iterator[Passage]:
    """Yield extensions of ``core`` by up to ``width`` words on each side, including ``core`` itself."""
    left_flanks = _align_flanks(
        text[: core.start][::-1], source[: core.source_start][::-1], width
    )
    right_flanks = _align_flanks(text[core.end :], source[core.source_end :], width)
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        left_flanks, right_flanks
    ):
        edits = int(left_edits + core.edits + right_edits)
        source_range = core.source_start - source_left, core.source_end + source_right
        yield Passage(core.start - left, core.end + right, *source_range, edits)


def _align_chain(
    text: np.ndarray,
    source: np.ndarray,
    chain: list[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Align a chain's gaps, splitting at the gap with the most edits until each subchain meets ``min_identity``."""
    gap_edits = [
        _count_gap_edits(text, source, *pair) for pair in zip(chain, chain[1:])
    ]
    subchains = [(0, len(chain) - 1)]
    while subchains:
        first, last = subchains.pop()
        head, tail = chain[first], chain[last]
        if tail.end - head.start + 2 * FLANK_WORDS < min_words:
            continue
        core = Passage(
            head.start,
            tail.end,
            head.source_start,
            tail.source_end,
            sum(gap_edits[first:last]),
        )
        if core.identity < min_identity:
            split_idx = max(range(first, last), key=gap_edits.__getitem__)
            subchains += [(first, split_idx), (split_idx + 1, last)]
            continue
        shortfall = max(min_words - (core.end - core.start), 0)
        for passage in _generate_extensions(
            text, source, core, FLANK_WORDS + shortfall
        ):
            if (
                passage.end - passage.start >= min_words
                and passage.identity >= min_identity
            ):
                yield passage
                break


def find_shared_passages(
    text: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> list[Passage]:
    """Return the passages ``text`` shares with ``source``, covering every exact match of at least ``min_words`` words."""
    if len(text) >= min_words and np.array_equal(text, source):
        return [Passage(0, len(text), 0, len(source), 0)]
    passages = []
    for chain in build_chains(
        _find_maximal_matches(text, source), MAX_GAP_WORDS, lead=min_words
    ):
        start, end = chain[0].start, chain[-1].end
        if end - start + 2 * FLANK_WORDS >= min_words and not _is_covered(
            passages, start, end
        ):
            for passage in _align_chain(text, source, chain, min_words, min_identity):
                _add_maximal_passage(passages, passage)
    return _drop_redundant_passages(passages)
