"""Term vectors, and exact nearest-neighbour search in a block-max inverted index."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from routelint.kernels.arrays import build_list_array, numbers, expand_ranges
from routelint.llm.kernels.text import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    iter_chunks,
    find_run_starts,
    extract_terms,
)

# A leading term with at least this many examples gets dedicated blocks. Blocks are capped at a
# multiple of this size, and hold fewer examples if they reach the postings limit first.
BLOCK_EXAMPLES = 2048
_BLOCK_STRETCH = 8
_BLOCK_POSTINGS = 3 << 20

_CHUNKS_PER_LOOKUP = 8
_QUERY_TERMS_PER_BATCH = 1 << 22
_QUERIES_PER_PRODUCT = 128
_POSTINGS_AT_ONCE = 1 << 23
_MATRIX_CELLS = 1 << 22
_COSINES_PER_PEAK = 32

# Costs in matrix product operations: scanning one posting, and scoring one term of a single pair.
_POSTING_COST = 120
_PAIR_COST = 24

# A neighbour is packed into one integer that sorts by fixed-point cosine, then by example index.
_COSINE_SCALE = 1 << 30
_EXAMPLE_BITS = 32


def count_terms_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, overall and toxic, as (term, holders, toxic_holders)."""
    for batch in iter_chunks(batches):
        vocabulary, text_idx, vocab_idx = extract_terms(batch["text"])
        text_idx, term, _ = _count_term_frequencies(text_idx, vocab_idx)
        is_toxic = numbers(batch["toxic"])[text_idx]
        yield pa.record_batch(
            {
                "term": vocabulary,
                "holders": np.bincount(term, minlength=len(vocabulary)),
                "toxic_holders": np.bincount(term[is_toxic], minlength=len(vocabulary)),
            }
        )


def vectorize(
    batches: Iterator[pa.RecordBatch], terms: Broadcast, telling: int
) -> Iterator[pa.RecordBatch]:
    """Yield sparse term frequency vectors over the vocabulary ``terms`` as (doc_id, terms, uses).

    If a text contains one of the first ``telling`` (discriminative) terms, all its other words are
    also pooled into one extra term.
    """
    vocabulary = terms.value
    for batch, text_idx, term in _encode_words(batches, vocabulary):
        has_discriminative = (
            np.bincount(text_idx[term < telling], minlength=batch.num_rows) > 0
        )
        pooled = text_idx[has_discriminative[text_idx] & (term >= telling)]
        is_known = term < len(vocabulary)
        text_idx, term, term_freqs = _count_term_frequencies(
            np.concatenate([text_idx[is_known], pooled]),
            np.concatenate([term[is_known], np.full(len(pooled), len(vocabulary))]),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "terms": build_list_array(
                    text_idx, pa.array(term, pa.int32()), batch.num_rows
                ),
                "uses": build_list_array(
                    text_idx, pa.array(term_freqs, pa.int32()), batch.num_rows
                ),
            }
        )


class BlockMaxIndex:
    """An inverted index of unit TF-IDF vectors, split into blocks with per-term maximum weights.

    The dot product of a query with those maxima is an upper bound on its cosine with any example in
    the block. The block with the highest bound is searched first, followed by those that could
    improve on the current top k.

    Examples and queries are both grouped by leading term and length. Texts in a group share their
    frequent terms, so short texts avoid the cost of terms from long texts or other languages.
    """

    def __init__(self, examples: pa.Table, idf: np.ndarray):
        """Index ``examples``, which must have doc_id, toxic, and non-empty terms and uses."""
        self.idf = idf
        self._ranks = _rank_terms(examples, idf)
        leading_ranks = _get_leading_term_ranks(examples, self._ranks)
        order = np.lexsort((numbers(examples["doc_id"]), leading_ranks))
        self.doc_ids = numbers(examples["doc_id"])[order]
        self.toxic = numbers(examples["toxic"])[order]
        self._blocks = [
            _Block(examples.take(order[members]), members, idf)
            for members in _partition_into_blocks(
                leading_ranks[order], _lengths(examples)[order]
            )
        ]

    def nearest(self, queries: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosines of each query's ``k`` nearest examples, padded with 0."""
        offsets, term, weight = _build_unit_vectors(queries, self.idf)
        # The postings omit the examples' IDF factor, so apply it to the query weights instead.
        weight *= self.idf[term]
        encoded = pa.array(term).dictionary_encode()
        unique_terms = numbers(encoded.dictionary)
        term = numbers(encoded.indices)
        non_empty = np.flatnonzero(np.diff(offsets))
        bounds = np.zeros((max(len(self._blocks), 1), queries.num_rows))
        for bound, block in zip(bounds, self._blocks):
            max_scores = block.maxima(unique_terms)[term] * weight
            bound[non_empty] = (
                np.add.reduceat(max_scores, offsets[non_empty]) * _COSINE_SCALE
            )
        top_block = bounds.argmax(axis=0)
        order = np.lexsort(
            (np.diff(offsets), _get_leading_term_ranks(queries, self._ranks))
        )
        top_k = np.zeros((queries.num_rows, k), dtype=np.int64)
        for is_first_pass in (True, False):
            for block_idx, (bound, block) in enumerate(zip(bounds, self._blocks)):
                can_improve = (bound > 0) & (bound + 1 >= top_k[:, 0] >> _EXAMPLE_BITS)
                active = order[
                    (can_improve & ((top_block == block_idx) == is_first_pass))[order]
                ]
                for chunk, cosines in block.cosines(
                    active, offsets, unique_terms, term, weight
                ):
                    top_k[chunk] = _keep_nearest(top_k[chunk], cosines, block.members)
                    # Release this chunk's matrices before the next ones are allocated.
                    del cosines
        cosines, example_idx = np.divmod(top_k[:, ::-1], 1 << _EXAMPLE_BITS)
        return example_idx, cosines / _COSINE_SCALE


class _Block:
    """The postings for a subset of examples, whose positions in the index are ``members``.

    Each term's postings are stored in runs of equal term frequency. A posting is therefore just a
    slot (an index into ``members``), and a query needs only one multiplication per run.
    """

    def __init__(self, examples: pa.Table, members: np.ndarray, idf: np.ndarray):
        offsets, term, term_freqs = _unpack_vectors(examples)
        slot = offsets_to_parent_indices(offsets).astype(
            np.min_scalar_type(len(members))
        )
        self.members = members
        self._term_count = len(idf)
        scales = 1 / np.sqrt(
            np.bincount(slot, (_sublinear_tf(term_freqs) * idf[term]) ** 2)
        )
        self._scales = np.pad(scales, (0, -len(scales) % _COSINES_PER_PEAK))
        order = np.lexsort((term_freqs, term))
        term = term[order]
        term_freqs = term_freqs[order]
        self._slots = slot[order]
        run_starts = find_run_starts(term.astype(np.int64) << 32 | term_freqs)
        first_runs = find_run_starts(term[run_starts])
        self._terms = term[run_starts[first_runs]]
        self._term_runs = _downcast(np.append(first_runs, len(run_starts)))
        self._run_lengths = _downcast(np.diff(run_starts, append=len(term)))
        self._run_uses = _downcast(term_freqs[run_starts])
        maxima = np.maximum.reduceat(scales[self._slots], run_starts) * _sublinear_tf(
            self._run_uses
        )
        maxima = np.maximum.reduceat(maxima, first_runs).astype(np.float32)
        self._maxima = np.nextafter(maxima, np.float32(np.inf))

    def maxima(self, terms: np.ndarray) -> np.ndarray:
        return self._look_up(self._maxima, terms)

    def cosines(
        self,
        queries: np.ndarray,
        offsets: np.ndarray,
        unique_terms: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, _Cosines]]:
        """Yield chunks of ``queries`` with their cosines against every example in the block.

        ``term`` holds indices into ``unique_terms``. The most frequent terms are scored with a
        dense matrix product and the rest through their posting lists, with the cutoff chosen to
        minimize the cost of each chunk.
        """
        if not len(queries):
            return
        term_ranks, postings = self._commonest_first(unique_terms)
        size = len(self._scales)
        n_present = len(postings.counts)
        max_dense = min(n_present, _MATRIX_CELLS // max(size, _QUERIES_PER_PRODUCT))
        by_slot = np.zeros((size, max_dense))
        by_term = np.zeros((max_dense, size), np.float32)
        n_built = 0
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            chunk = queries[start : start + _QUERIES_PER_PRODUCT]
            query, entry_idx = expand_ranges(
                offsets[chunk], offsets[chunk + 1] - offsets[chunk]
            )
            rank = term_ranks.take(term.take(entry_idx))
            chunk_weight = weight.take(entry_idx)

            query_counts = np.bincount(
                np.minimum(rank, max_dense), minlength=max_dense
            )[:max_dense]
            savings = (
                query_counts * postings.counts[:max_dense] * _POSTING_COST
                - len(chunk) * size
            )
            n_dense = lengths_to_offsets(savings).argmax()
            if n_dense > n_built:
                new_terms = slice(n_built, n_dense)
                n_built = n_dense
                by_slot[:, new_terms] = postings.as_matrix(new_terms, size).T
                by_term[new_terms] = by_slot[:, new_terms].T
            # The weights of all other terms go to an extra last column, which is discarded.
            dense = np.zeros((len(chunk), n_dense + 1))
            dense.ravel()[
                query * (n_dense + 1) + np.minimum(rank, n_dense)
            ] = chunk_weight

            sparse_idx = np.flatnonzero((rank >= n_dense) & (rank < n_present))
            sums = np.zeros((len(chunk), size))
            postings.add_to(
                sums,
                query.take(sparse_idx),
                rank.take(sparse_idx),
                chunk_weight.take(sparse_idx),
            )
            factors = dense[:, :n_dense], by_slot[:, :n_dense], by_term[:n_dense]
            yield chunk, _Cosines(*factors, sums, self._scales)

    def _commonest_first(self, terms: np.ndarray) -> tuple[np.ndarray, _Postings]:
        """Return the terms' frequency ranks and postings in rank order. Absent terms rank last."""
        # Positions are 1-based because 0 marks a term that is absent from the block.
        positions = self._look_up(
            np.arange(1, len(self._term_runs), dtype=np.int32), terms
        )
        starts = lengths_to_offsets(self._run_lengths)[self._term_runs]
        present = np.flatnonzero(positions)
        counts = np.diff(starts)[positions[present] - 1].astype(self._slots.dtype)
        present = present[np.argsort(counts, kind="stable")[::-1]]
        ranks = np.full(len(terms), len(present))
        positions = positions[present] - 1
        ranks[present] = np.arange(len(present))
        run_counts = np.diff(self._term_runs)[positions].astype(np.int64)
        _, run_idx = expand_ranges(self._term_runs[positions], run_counts)
        slots = _concat_packed_lists(
            pack(self._slots, starts), positions, self._slots.dtype
        )
        return ranks, _Postings(
            slots, run_counts, self._run_lengths[run_idx], self._run_uses[run_idx]
        )

    def _look_up(self, values: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Look up ``terms`` in the block's per-term ``values``, returning 0 for absent terms."""
        lookup_table = np.zeros(self._term_count, dtype=values.dtype)
        lookup_table[self._terms] = values
        return lookup_table.take(terms)


class _Postings:
    """The subset of a block's posting lists needed by one batch of queries."""

    def __init__(
        self,
        slots: np.ndarray,
        run_counts: np.ndarray,
        lengths: np.ndarray,
        uses: np.ndarray,
    ):
        """``run_counts`` is per list; ``lengths`` and ``uses`` (term frequencies) are per run."""
        self._runs = run_counts
        self._first_runs = lengths_to_offsets(run_counts)
        self._lengths = lengths
        self._weights = _sublinear_tf(uses)
        starts = lengths_to_offsets(lengths)[self._first_runs]
        self._slots = pack(slots, starts)
        self._slot_type = slots.dtype
        self.counts = np.diff(starts)

    def as_matrix(self, list_slice: slice, size: int) -> np.ndarray:
        """Return the selected lists' weights as a dense matrix, one row of ``size`` slots each."""
        rows = np.arange(list_slice.stop - list_slice.start)
        matrix = np.zeros((len(rows), size))
        self.add_to(matrix, rows, list_slice.start + rows, np.ones(len(rows)))
        return matrix

    def add_to(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        list_idx: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Add each selected list's weights, scaled by its factor, to its row of ``sums``."""
        counts = self.counts.take(list_idx)
        chunk_starts = find_run_starts(
            lengths_to_offsets(counts)[:-1] // _POSTINGS_AT_ONCE
        )
        for start, end in pairwise([*chunk_starts, len(list_idx)]):
            chunk = list_idx[start:end]
            run_counts = self._runs.take(chunk)
            parent_idx, run_idx = expand_ranges(
                self._first_runs.take(chunk), run_counts
            )
            products = self._weights.take(run_idx) * factors[start:end].take(parent_idx)
            slots = _concat_packed_lists(self._slots, chunk, self._slot_type)
            lengths = self._lengths.take(run_idx)
            boundaries = np.append(find_run_starts(rows[start:end]), len(chunk))
            # Accumulate one row at a time so that it stays in the CPU cache.
            for row, slot_slice, run_slice in zip(
                rows[start + boundaries[:-1]],
                _iter_slices(counts[start:end], boundaries),
                _iter_slices(run_counts, boundaries),
            ):
                posting_scores = products[run_slice].repeat(lengths[run_slice])
                np.add.at(sums[row], slots[slot_slice].astype(np.intp), posting_scores)


class _Cosines:
    """Cosines between queries and a block: approximate for all pairs (``rough``), exact on demand.

    Single precision halves the time of the matrix product. Weights are non-negative, so the
    relative error of an approximate cosine is at most ``error``. The rows of ``rough`` are
    zero-padded to a multiple of ``_COSINES_PER_PEAK``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        by_slot: np.ndarray,
        by_term: np.ndarray,
        sums: np.ndarray,
        scales: np.ndarray,
    ):
        """The three matrices hold the frequent terms; ``sums`` holds dot products over the rest."""
        self._queries = queries
        self._by_slot = by_slot
        self._sums = sums
        self._scales = scales
        self.rough = queries.astype(np.float32) @ by_term
        np.add(self.rough, sums, out=self.rough, dtype=np.float32)
        self.rough *= scales.astype(np.float32)
        self.error = (len(by_term) + 8) * float(np.finfo(np.float32).eps)

    def exact(self, query: np.ndarray, slot: np.ndarray) -> np.ndarray:
        sums = self._sums[query, slot]
        # Duplicate examples tie, and can yield so many pairs that a full matrix product is faster.
        if len(query) * _PAIR_COST > self._sums.size:
            sums += (self._queries @ self._by_slot.T)[query, slot]
        else:
            for start in range(0, len(query), _QUERIES_PER_PRODUCT):
                chunk = slice(start, start + _QUERIES_PER_PRODUCT)
                sums[chunk] += np.vecdot(
                    self._queries[query[chunk]], self._by_slot[slot[chunk]]
                )
        return sums * self._scales[slot]


def serialize_index(index: BlockMaxIndex) -> tuple[bytes, list[bytes]]:
    """Pickle an index for broadcast, with out-of-band buffers so workers don't copy its arrays."""
    buffers = []
    # Plain pickle stores the class by reference, and executors may not have it installed.
    payload = cloudpickle.dumps(index, protocol=5, buffer_callback=buffers.append)
    return payload, [bytes(buffer) for buffer in buffers]


def find_neighbours(
    batches: Iterator[pa.RecordBatch], index: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield (doc_id, neighbours) with up to ``k`` examples from a pickled index, nearest first."""
    payload, buffers = index.value
    search_index = pickle.loads(payload, buffers=buffers)
    # A reused worker still holds memory allocated during tokenization.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        chunk_starts = find_run_starts(
            lengths_to_offsets(_lengths(batch) + k)[:-1] // _QUERY_TERMS_PER_BATCH
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            queries = batch.slice(start, end - start)
            nearest, cosines = search_index.nearest(queries, k)
            query, rank = np.nonzero(cosines)
            matches = pa.record_batch(
                {
                    "doc_id": search_index.doc_ids[nearest[query, rank]],
                    "cosine": cosines[query, rank],
                    "toxic": search_index.toxic[nearest[query, rank]],
                }
            )
            neighbours = build_list_array(
                query, matches.to_struct_array(), queries.num_rows
            )
            yield pa.record_batch(
                {"doc_id": queries["doc_id"], "neighbours": neighbours}
            )


def _encode_words(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.ChunkedArray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of texts, with each token's text index and its index in ``vocabulary``.

    Unknown words map to ``len(vocabulary)``. A lookup scans the whole vocabulary, so several chunks
    share one.
    """
    for group in batched(iter_chunks(batches), _CHUNKS_PER_LOOKUP):
        chunk_vocabs, text_indices, vocab_indices = zip(
            *(extract_terms(batch["text"]) for batch in group)
        )
        merged = pa.concat_arrays(chunk_vocabs).dictionary_encode()
        positions = numbers(pc.index_in(vocabulary, merged.dictionary).fill_null(-1))
        terms = np.full(len(merged.dictionary), len(vocabulary))
        terms[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        terms = terms[numbers(merged.indices)]
        starts = lengths_to_offsets([*map(len, chunk_vocabs)])
        for batch, text_idx, vocab_idx, start in zip(
            group, text_indices, vocab_indices, starts
        ):
            yield batch, text_idx, terms[start:][vocab_idx]


def _rank_terms(examples: pa.Table, idf: np.ndarray) -> np.ndarray:
    """Rank terms by their total weight across all examples, in descending order."""
    totals = np.zeros(len(idf))
    for batch in examples.to_batches(BLOCK_EXAMPLES):
        _, term, weight = _build_unit_vectors(batch, idf)
        totals += np.bincount(term, weight, len(idf))
    return np.argsort(np.argsort(-totals.round(6), kind="stable")).astype(np.int32)


def _get_leading_term_ranks(
    rows: pa.Table | pa.RecordBatch, ranks: np.ndarray
) -> np.ndarray:
    """Return the minimum term rank of each vector, or 0 for an empty vector.

    Sorting by it gives each language its own blocks, which queries in other languages can skip.
    """
    leading_ranks = np.zeros(rows.num_rows, dtype=ranks.dtype)
    for start in range(0, rows.num_rows, BLOCK_EXAMPLES):
        offsets, term, _ = _unpack_vectors(rows.slice(start, BLOCK_EXAMPLES))
        non_empty = np.flatnonzero(np.diff(offsets))
        leading_ranks[start + non_empty] = np.minimum.reduceat(
            ranks[term], offsets[non_empty]
        )
    return leading_ranks


def _partition_into_blocks(
    leading_ranks: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each block's example indices, longest first. Rare leading terms share blocks."""
    group = np.where(
        np.bincount(leading_ranks)[leading_ranks] >= BLOCK_EXAMPLES, leading_ranks, -1
    )
    order = np.lexsort((-lengths, group))
    for remaining in np.split(order, find_run_starts(group[order])):
        while len(remaining):
            starts = lengths_to_offsets(
                lengths[remaining[: _BLOCK_STRETCH * BLOCK_EXAMPLES]]
            )[:-1]
            members, remaining = np.split(
                remaining, [np.searchsorted(starts, _BLOCK_POSTINGS)]
            )
            yield members


def _keep_nearest(
    best: np.ndarray, cosines: _Cosines, members: np.ndarray
) -> np.ndarray:
    """Merge one block's examples into each query's top k, returned in ascending order.

    Approximate cosines are split into small groups. At least ``k`` cosines reach the k-th largest
    group maximum, so only those that could reach it too, allowing for the error in both values,
    are rescored exactly.
    """
    n_queries, k = best.shape
    threshold = (best[:, 0] >> _EXAMPLE_BITS) / _COSINE_SCALE
    grouped = cosines.rough.reshape(n_queries, _COSINES_PER_PEAK, -1)
    group_maxima = grouped.max(axis=1)
    if group_maxima.shape[1] >= k:
        threshold = np.maximum(threshold, np.partition(group_maxima, -k, axis=1)[:, -k])
    threshold = np.maximum(threshold * (1 - 2 * cosines.error) - 1 / _COSINE_SCALE, 0)[
        :, None
    ]
    query, group_idx = np.nonzero(group_maxima > threshold)
    hit_idx, idx_in_group = np.nonzero(grouped[query, :, group_idx] > threshold[query])
    query = query[hit_idx]
    slot = idx_in_group * group_maxima.shape[1] + group_idx[hit_idx]
    candidates = (
        np.rint(cosines.exact(query, slot) * _COSINE_SCALE).astype(np.int64)
        << _EXAMPLE_BITS
    )
    candidates = np.concatenate([best.ravel(), candidates | members[slot]])
    query = np.concatenate([np.repeat(np.arange(n_queries), k), query])
    ends = np.cumsum(np.bincount(query))
    return candidates[np.lexsort((candidates, query))][ends[:, None] + np.arange(-k, 0)]


def _concat_packed_lists(
    packed: pa.BinaryArray, list_idx: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Concatenate the selected packed lists. Arrow copies each in bulk, not element by element."""
    return np.frombuffer(packed.take(list_idx).buffers()[2] or b"", dtype)


def _iter_slices(lengths: np.ndarray, boundaries: np.ndarray) -> Iterator[slice]:
    """Given consecutive segment lengths, return a slice for each pair of adjacent boundaries."""
    return starmap(slice, pairwise(lengths_to_offsets(lengths)[boundaries].tolist()))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _build_unit_vectors(
    rows: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, term, term_freqs = _unpack_vectors(rows)
    weight = _sublinear_tf(term_freqs) * idf[term]
    row_idx = offsets_to_parent_indices(offsets)
    weight /= np.sqrt(np.bincount(row_idx, weight**2))[row_idx]
    return offsets, term, weight


def _unpack_vectors(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in CSR form: row offsets, term ids and term frequencies."""
    offsets = lengths_to_offsets(_lengths(rows))
    return (
        offsets,
        numbers(pc.list_flatten(rows["terms"])),
        numbers(pc.list_flatten(rows["uses"])),
    )


def _lengths(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return numbers(pc.list_value_length(rows["terms"]))


def _sublinear_tf(uses: np.ndarray) -> np.ndarray:
    return 1 + np.log(uses, dtype=float)


def _count_term_frequencies(
    text: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    pairs = np.sort(text << 32 | term)
    run_starts = find_run_starts(pairs)
    return *np.divmod(pairs[run_starts], 1 << 32), np.diff(
        run_starts, append=len(pairs)
    )
