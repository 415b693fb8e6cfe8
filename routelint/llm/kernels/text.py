"""Word tokenization of text columns, and hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import numbers, expand_ranges

CHUNK_BYTES = 2 << 20

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        lengths = numbers(pc.binary_length(batch[column])).astype(np.int64)
        chunk_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def unpack(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and row offsets; the inverse of ``unpack``."""
    buffers = [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32))]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [*buffers, pa.py_buffer(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash sequences, where column i holds the hash of each sequence's i-th element."""
    columns = iter(columns)
    combined = next(columns).copy()
    for column in columns:
        combined *= _GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def hash_word_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, ignoring text boundaries."""
    padded = np.pad(word_hashes, (0, width))
    return hash_sequences(
        padded[step : step + len(word_hashes)] for step in range(width)
    )


class Words:
    """The words of a text column as one flat sequence; ``offsets`` marks the text boundaries."""

    def __init__(self, texts: pa.Array):
        self.data, byte_offsets = unpack(texts)
        is_word_byte = self.belongs_to_word(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    @staticmethod
    def belongs_to_word(data: np.ndarray) -> np.ndarray:
        return (data != 0x20) & ((data < 0x09) | (data > 0x0D))

    def strings(self, indices: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the words at ``indices``, or all words by default."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        indices = np.arange(len(self.starts)) if indices is None else indices
        return pack(self.data, bounds).take(2 * indices + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_idx = np.flatnonzero(lengths > 8)
        parent_idx, chunk_idx = expand_ranges(
            np.ones_like(long_idx), (lengths[long_idx] - 1) // 8
        )
        word_idx = long_idx[parent_idx]
        chunk_offsets = 8 * chunk_idx
        chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        np.add.at(hashes, word_idx, mix64(chunks + mix64(chunk_idx.view(np.uint64))))
        return hashes + lengths.view(np.uint64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


class _AsciiPreTokens(Words):
    """Pre-tokens obtained by splitting on non-letter ASCII characters."""

    @staticmethod
    def belongs_to_word(data: np.ndarray) -> np.ndarray:
        lowercased = data | 0x20
        return (data >= 0x80) | (lowercased >= ord("a")) & (lowercased <= ord("z"))


def extract_terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Extract lowercased runs of letters as terms.

    Returns the vocabulary, and the text index and vocabulary index of each occurrence. The costly
    Unicode rules are applied only to the distinct pre-tokens from an initial ASCII split.
    """
    pre_tokens = _AsciiPreTokens(pc.ascii_lower(texts))
    encoded = pre_tokens.strings().dictionary_encode()
    distinct = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    codes = numbers(encoded.indices)
    row_idx = offsets_to_parent_indices(pre_tokens.offsets)
    if pc.all(pc.utf8_is_alpha(distinct), min_count=0).as_py():
        terms = distinct.dictionary_encode()
        return terms.dictionary, row_idx, numbers(terms.indices)[codes]
    words = Words(pc.replace_substring_regex(distinct, r"[^\p{L}\p{M}]+", " "))
    terms = words.strings().cast(pa.string()).dictionary_encode()
    pre_token_idx, word_idx = expand_ranges(words.offsets[codes], words.counts[codes])
    return terms.dictionary, row_idx[pre_token_idx], numbers(terms.indices)[word_idx]
