"""Shingle sets, segment signatures, and exact Jaccard similarity verification.

Band b covers the pairs whose larger set has more than 2^(b-1) and at most 2^b shingles. A set is
assigned to its own band, and to the next one if it could have a match there. Within a band, all
sets partition the hash range into the same segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import numbers, expand_ranges
from routelint.llm.kernels.text import (
    Words,
    hash_word_ngrams,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    iter_chunks,
    find_run_starts,
    hash_sequences,
    unpack,
)

# Segments beyond what the pigeonhole principle requires, so even tiny sets can choose among them.
_EXTRA_SEGMENTS = 8
_RESULTS_PER_BATCH = 10_000


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_word_ngrams(hashes, width)
    short_idx = np.flatnonzero((words.counts > 0) & (words.counts < width))
    ngrams[words.offsets[short_idx]] = hash_sequences(
        hashes.take(words.offsets[short_idx] + step, mode="clip")
        * (step < words.counts[short_idx])
        for step in range(width)
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    values = ngrams[expand_ranges(words.offsets[:-1], counts)[1]]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


class BandAssignments:
    """Assignment of sets to size bands: one entry per (set, band), with its distance bounds."""

    def __init__(self, offsets: np.ndarray, threshold: Fraction):
        numerator = threshold.numerator
        denominator = threshold.denominator
        sizes = np.diff(offsets)
        max_match_size = sizes * denominator // numerator
        own_band, last_band = (
            np.frexp(size - 1)[1] for size in (sizes, max_match_size)
        )
        self.set, self.band = expand_ranges(
            own_band, (last_band - own_band + 1) * (sizes > 0)
        )
        self.is_own_band = self.band == own_band[self.set]
        self.size = sizes[self.set]
        self._first = offsets[self.set]

        def max_distance(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
            return (
                (size_a + size_b)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        band_limit = 1 << self.band
        # Upper bounds on the symmetric difference of matching sets: any two sets in the band,
        # this set and any other, and this set and a smaller one.
        self.band_distance = max_distance(band_limit, band_limit)
        self.distance = max_distance(
            self.size, np.minimum(max_match_size[self.set], band_limit)
        )
        self.distance_down = max_distance(self.size, self.size)

    def cut(
        self, values: np.ndarray, num_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' shingles and their segment ids, numbered across all entries."""
        entry_idx, positions = expand_ranges(self._first, self.size)
        shingles = values[positions]
        local_segment_ids = (shingles >> 32).view(np.int64) * num_segments[
            entry_idx
        ] >> 32
        return shingles, lengths_to_offsets(num_segments)[entry_idx] + local_segment_ids


def leading_segments(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield (signature, doc_id) for a prefix of each set's non-empty segments.

    The prefix length is the set's ``distance`` plus a margin that is constant within a band. Given
    two matching sets, take the one whose prefix ends first: all but ``distance`` of its segments
    are in the other's prefix, so they overlap by at least the margin.
    The lowest bit of a signature holds the parity of its band.
    """
    for batch in iter_chunks(batches):
        values, offsets = build_shingle_sets(batch["text"], width)
        bands = BandAssignments(offsets, threshold)
        num_segments = bands.band_distance * 7 // 5 + _EXTRA_SEGMENTS
        shingles, segment_ids = bands.cut(values, num_segments)
        starts = find_run_starts(segment_ids)
        bounds = np.searchsorted(segment_ids[starts], lengths_to_offsets(num_segments))
        prefix_len = (
            bands.distance + 1 + bands.band_distance // 12 + _EXTRA_SEGMENTS // 2
        )
        entry_idx, prefix_idx = expand_ranges(
            bounds[:-1], np.minimum(np.diff(bounds), prefix_len)
        )
        band = bands.band[entry_idx]
        signature = mix64(
            np.add.reduceat(shingles, starts)[prefix_idx] + band.view(np.uint64)
        )
        yield pa.record_batch(
            {
                "signature": signature.view(np.int64) & -2 | band & 1,
                "doc_id": numbers(batch["doc_id"])[bands.set][entry_idx],
            }
        )


def screened_sets(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield (doc_id, n_shingles, shingles), with empty ``shingles`` for sets that cannot match.

    A set is pruned if, in each of its bands, its unshared segment count exceeds its distance bound.
    """
    for batch in iter_chunks(batches):
        values, offsets = build_shingle_sets(batch["text"], width)
        bands = BandAssignments(offsets, threshold)
        sizes = np.diff(offsets)
        num_unshared = np.stack(
            [numbers(batch["private_even"]), numbers(batch["private_odd"])]
        )
        is_candidate = np.zeros(batch.num_rows, dtype=bool)
        is_candidate[
            bands.set[num_unshared[bands.band & 1, bands.set] <= bands.distance]
        ] = True
        packed = pack(
            values[np.repeat(is_candidate, sizes)],
            lengths_to_offsets(sizes * is_candidate),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "shingles": packed}
        )


def index_entries(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield signatures for every segment of every set and for its single-shingle deletions.

    Each segment supports two lookups: exact matches, and matches that differ by one shingle.
    ``spare`` is the number of lookups a set can skip; it is null outside the set's own band.
    """
    for batch in iter_chunks(batches, "shingles"):
        values, offsets = unpack(batch["shingles"], np.uint64)
        bands = BandAssignments(offsets, threshold)
        num_segments = bands.band_distance * 3 // 4 + _EXTRA_SEGMENTS
        shingles, shingle_segment_ids = bands.cut(values, num_segments)
        entry_idx, local_segment_ids = expand_ranges(
            np.zeros_like(num_segments), num_segments
        )
        sums = mix64((bands.band[entry_idx] << 32 | local_segment_ids).view(np.uint64))
        np.add.at(sums, shingle_segment_ids, shingles)
        signature = mix64(np.concatenate([sums, sums[shingle_segment_ids] - shingles]))
        segment_ids = np.concatenate([np.arange(len(sums)), shingle_segment_ids])
        is_whole = np.arange(len(segment_ids)) < len(sums)
        entry_idx = entry_idx[segment_ids]
        skippable_lookups = (2 * num_segments - bands.distance_down - 1).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "signature": signature.view(np.int64),
                "is_whole": is_whole,
                "is_empty": np.bincount(segment_ids)[segment_ids] == 1,
                "doc_id": numbers(batch["doc_id"])[bands.set][entry_idx],
                "segment": local_segment_ids.astype(np.int32)[segment_ids],
                "spare": pa.array(
                    skippable_lookups[entry_idx], mask=~bands.is_own_band[entry_idx]
                ),
            }
        )


def close_to_centre(
    batches: Iterator[pa.RecordBatch], closeness: Fraction
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``shingles`` and ``centre`` have Jaccard similarity >= ``closeness``.

    Both columns are dropped from the output.
    """

    def is_similar(shingles: bytes, centre: bytes) -> bool:
        left, right = (
            np.frombuffer(packed, np.uint64) for packed in (shingles, centre)
        )
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        union = len(left) + len(right) - overlap
        return closeness.denominator * overlap >= closeness.numerator * union

    for batch in iter_chunks(batches, "shingles"):
        mask = map(is_similar, numbers(batch["shingles"]), numbers(batch["centre"]))
        yield batch.drop_columns(["shingles", "centre"]).filter(np.fromiter(mask, bool))


def verify(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare probes with tile members by exact Jaccard similarity.

    Rows must be ordered by tile and lane, with members before probes. Instead of emitting pairs,
    each matched document gets one row with its link count (including copies) and a ``leader``.
    These rows form the same connected components as the matching pairs.
    """
    columns = "tile", "lane", "is_probe", "doc_id", "copies", "shingles"
    rows = (
        row
        for batch in iter_chunks(batches, "shingles")
        for row in zip(*(numbers(batch[column]).tolist() for column in columns))
    )
    results: list[tuple[int, int, int]] = []
    for (_, _, is_probe), group in groupby(rows, itemgetter(0, 1, 2)):
        docs = (row[3:] for row in group)
        if not is_probe:
            tile = _TileIndex(*zip(*docs), threshold)
            continue
        results += filter(None, (tile.link(*probe) for probe in docs))
        results += tile.linked_members()
        if len(results) >= _RESULTS_PER_BATCH:
            yield _build_link_batch(results)
            results = []
    yield _build_link_batch(results)


class _TileIndex:
    """An inverted index over a tile's shingle sets that tracks the matches found by probes."""

    def __init__(
        self, doc_ids: tuple, copies: tuple, shingle_sets: tuple, threshold: Fraction
    ):
        self.doc_ids = np.array(doc_ids)
        self.copies = np.array(copies)
        self.threshold = threshold
        self.sizes = np.array([len(shingles) // 8 for shingles in shingle_sets])
        shingles = np.frombuffer(b"".join(shingle_sets), np.uint64)
        order = np.argsort(shingles)
        self.shingles, self.holders = (
            shingles[order],
            offsets_to_parent_indices(lengths_to_offsets(self.sizes))[order],
        )
        self.leaders, self.links = self.doc_ids.copy(), np.zeros_like(self.copies)

    def link(
        self, doc_id: int, copies: int, shingles: bytes
    ) -> tuple[int, int, int] | None:
        """Link a probe to the matching members that precede it in (size, doc_id) order."""
        probe = np.frombuffer(shingles, np.uint64)
        starts = np.searchsorted(self.shingles, probe)
        _, hits = expand_ranges(
            starts, np.searchsorted(self.shingles, probe, "right") - starts
        )
        overlap = np.bincount(self.holders[hits], minlength=len(self.sizes))
        union = self.sizes + len(probe) - overlap
        is_match = (
            self.threshold.denominator * overlap >= self.threshold.numerator * union
        )
        is_match &= (self.sizes < len(probe)) | (self.sizes == len(probe)) & (
            self.doc_ids < doc_id
        )
        if not is_match.any():
            return None
        self.links[is_match] += copies
        matched_leaders = self.leaders[is_match]
        leader = matched_leaders.min()
        if leader != matched_leaders.max():
            self.leaders[np.isin(self.leaders, matched_leaders)] = leader
        return doc_id, leader, self.copies[is_match].sum()

    def linked_members(self) -> Iterator[tuple[int, int, int]]:
        has_links = self.links > 0
        return zip(
            self.doc_ids[has_links], self.leaders[has_links], self.links[has_links]
        )


def _build_link_batch(results: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(results, dtype=np.int64).reshape(-1, 3).T
    return pa.record_batch(list(columns), names=["doc_id", "leader", "links"])
