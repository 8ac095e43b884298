"""Vectorized word tokenization and hashing of Arrow text batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which UTF-8 bytes belong to a word. All non-ASCII bytes do.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

CHUNK_BYTES = 2 << 20
# The increment of the SplitMix64 generator, whose output function is :func:`mix64`.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within that group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced slices with a total size of at most ``limit``, excluding each slice's last item."""
    if len(sizes):
        offsets = sizes_to_offsets(sizes)
        target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
        starts = np.flatnonzero(
            np.diff(offsets[:-1] // target_size, prepend=-1)
        ).tolist()
        yield from map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of string data, to bound task memory.

    ``row_bytes`` is a fixed overhead added to the string size of each row.
    """
    for batch in batches:
        string_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        sizes = row_bytes + sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in string_columns
        )
        yield from (batch[row_slice] for row_slice in split_by_size(sizes, chunk_bytes))


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngrams *= GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


class Words:
    """The word tokens of an array of texts, in order, with A-Z lowercased. Null texts have no tokens.

    Text ``i`` contains the words from ``offsets[i]`` up to but excluding ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = ALPHANUMERIC):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self._text_starts = get_binary_buffers(pc.ascii_lower(padded_texts))
        self._data = data.tobytes() + b" " * 8
        self._inside = np.frombuffer(self._data.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[::2].copy()
        self._sizes = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        word_bytes = pa.py_buffer(np.frombuffer(self._data, np.uint8)[self._inside])
        offsets = pa.py_buffer(sizes_to_offsets(self._sizes).astype(np.int32))
        return pa.StringArray.from_buffers(len(self._sizes), offsets, word_bytes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length in 8-byte blocks."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        hashes = mix64(
            blocks[self._starts] & _BYTE_PREFIX_MASKS[self._sizes.clip(max=8)]
        )
        long_word_indices = np.flatnonzero(self._sizes > 8)
        word_indices, block_indices = expand_group_indices(
            (self._sizes[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[word_indices]
        byte_offsets = 8 * block_indices + 8
        tail_blocks = (
            blocks[self._starts[word_indices] + byte_offsets]
            & _BYTE_PREFIX_MASKS[(self._sizes[word_indices] - byte_offsets).clip(max=8)]
        )
        np.add.at(hashes, word_indices, mix64(tail_blocks ^ mix64(byte_offsets)))
        return hashes ^ mix64(self._sizes)

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end offsets of each word within its text, in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) >> 6 == 2
        )
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_starts[:-1],
                self._starts,
                self._starts + self._sizes,
            )
        )
        text_starts = np.repeat(text_starts, self.counts)
        return starts - text_starts, ends - text_starts
