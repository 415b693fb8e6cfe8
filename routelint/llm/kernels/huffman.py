"""Length-limited canonical Huffman codes."""

from __future__ import annotations

import numpy as np

from routelint.llm.kernels.text import lengths_to_offsets, find_run_starts

# A code and its offset within a byte must fit into the 32 bits that the decoder reads at once.
MAX_CODE_BITS = 24

# Number of symbols between checkpoints. This is part of the file format.
CHECKPOINT_SYMBOLS = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` with package-merge; 0 for unused symbols."""
    used_symbols = np.flatnonzero(counts)
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used_symbols) < 2:
        lengths[used_symbols] = 1
        return lengths
    leaves = counts[used_symbols]
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        used_symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        slot_counts = 1 << self.width - lengths[used_symbols].astype(np.int64)
        self._left_aligned = np.zeros(len(lengths), dtype=np.uint64)
        self._left_aligned[used_symbols] = (
            lengths_to_offsets(slot_counts)[:-1].view(np.uint64) << 64 - self.width
        )
        # Decoding table: maps each ``width``-bit pattern to (first symbol << 8 | code length).
        self._table = np.repeat(
            (used_symbols << 8 | lengths[used_symbols]).astype(np.uint32), slot_counts
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more symbols MSB first; return the payload and checkpoint bit offsets."""
        bit_offsets = lengths_to_offsets(self.lengths.take(symbols))
        starts = bit_offsets[:-1].view(np.uint64)
        shifted_codes = self._left_aligned.take(symbols) >> (starts & 31)
        spans = np.bitwise_or.reduceat(shifted_codes, find_run_starts(starts >> 5))
        words = np.pad((spans >> 32).astype(np.uint32), (0, 1))
        words[1:] |= spans.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8]
        return payload, bit_offsets[:-1:CHECKPOINT_SYMBOLS]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols, vectorized across the given consecutive checkpoints."""
        padded = payload + bytes(4 * CHECKPOINT_SYMBOLS)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((CHECKPOINT_SYMBOLS, len(bit_offsets)), dtype=np.uint32)
        for row in entries:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            row[:] = self._table.take(lookahead >> 32 - self.width)
            bit_offsets += row & 0xFF
        return entries.T.ravel()[:count] >> 8
