"""Prediction by partial matching: escape method C with exclusion, on a trie of byte contexts.

An n-gram is a byte and its preceding context, packed into an integer with that byte in the lowest
bits. Masking an n-gram shortens its context, so the highest-order counts determine the whole trie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import numbers
from routelint.llm.kernels.text import unpack

ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY_BYTE = 0xFF

# Number of trailing context bytes used to partition the trie into branches. The lower-order levels
# hold at most 256 * 256 n-grams and are sent to every task.
BRANCH_ORDER = 2


def gram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def byte_grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased n-gram for every byte and end marker, and per-text offsets."""
    data, offsets = unpack(pc.ascii_lower(texts))
    symbols = np.pad(np.insert(data, offsets[1:], BOUNDARY_BYTE), (7, 0))
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", symbols, strides=(1,)) & gram_mask(order)
    for context_len in range(order):
        positions = offsets[:-1] + context_len
        ngrams[positions[positions < offsets[1:]]] |= gram_mask(order) ^ gram_mask(
            context_len
        )
    return pa.array(ngrams), offsets


class TrieLevel:
    """Byte counts and per-context totals for all contexts of one order."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, parent: TrieLevel | None
    ):
        self.order = parent.order + 1 if parent else 0
        self.shorter = parent
        self._grams, ngram_idx = np.unique(
            ngrams & gram_mask(self.order), return_inverse=True
        )
        self._counts = np.bincount(ngram_idx, counts, len(self._grams) + 1)
        self._contexts, context_idx = np.unique(self._grams >> 8, return_inverse=True)
        parent_counts = (
            parent.counts(self._grams) if parent else np.zeros(len(context_idx))
        )
        self._totals = np.stack(
            [
                np.bincount(context_idx, weights, len(self._contexts) + 1)
                for weights in (self._counts[:-1], None, parent_counts)
            ]
        )

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        return self._counts[
            _find_key_positions(self._grams, ngrams & gram_mask(self.order))
        ]

    def totals(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each context's total count, distinct bytes, and their count in its parent."""
        return self._totals[
            :,
            _find_key_positions(self._contexts, (ngrams & gram_mask(self.order)) >> 8),
        ]


def extend_trie(
    level: TrieLevel | None, ngrams: np.ndarray, counts: np.ndarray, order: int
) -> TrieLevel:
    """Add the levels up to ``order`` to a trie, and return the deepest."""
    while level is None or level.order < order:
        level = TrieLevel(ngrams, counts, level)
    return level


def log_probabilities(level: TrieLevel, ngrams: np.ndarray) -> np.ndarray:
    """Return log10 P(byte | context) for each n-gram.

    A context that hasn't seen the byte escapes to the next lower order, with a weight of one per
    distinct byte. Its own bytes are then excluded, as they would have been coded already. Unseen
    bytes share the escape probability of the empty context equally.
    """
    probability = np.ones(len(ngrams))
    is_pending = np.ones(len(ngrams), dtype=bool)
    excluded_count = excluded_bytes = np.zeros(len(ngrams))
    while level:
        count, (total, num_distinct, parent_count) = level.counts(ngrams), level.totals(
            ngrams
        )
        escape = num_distinct - excluded_bytes
        is_coded = is_pending & (escape > 0)
        weight = np.where(count > 0, count, escape)
        probability[is_coded] *= (
            weight[is_coded] / (total - excluded_count + escape)[is_coded]
        )
        is_pending &= count == 0
        excluded_count = parent_count
        excluded_bytes = num_distinct
        level = level.shorter
    probability[is_pending] /= ALPHABET_SIZE - excluded_bytes[is_pending]
    return np.log10(probability)


def score_branch(branch: pa.Table, base_level: TrieLevel, order: int) -> pa.Table:
    """Add a log-probability ``value`` column to the (token, uses) rows of one branch.

    N-grams with a zero count are scored but not added to the trie.
    """
    ngrams = numbers(branch["token"])
    counts = numbers(branch["uses"])
    trie = extend_trie(base_level, ngrams[counts > 0], counts[counts > 0], order)
    return pa.table(
        {"token": ngrams, "uses": counts, "value": log_probabilities(trie, ngrams)}
    )


def _find_key_positions(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    positions = np.searchsorted(keys, queries)
    return np.where(np.append(keys, -1)[positions] == queries, positions, len(keys))
