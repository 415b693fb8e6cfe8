"""Substring deduplication: select seeds by winnowing, extend them, and remove repeated spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import build_list_array, numbers, expand_ranges
from routelint.llm.kernels.text import (
    Words,
    hash_word_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_chunks,
    find_run_starts,
)

# Limits the output batch size, since a widely quoted text can produce many excerpts.
_EXCERPTS_PER_BATCH = 4096


def choose_seed_length(min_words: int) -> int:
    """Return the seed length in words.

    Longer seeds produce fewer chance matches, while shorter ones are sampled more sparsely.
    """
    return (min_words + 1) // 2


def pick_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield (anchor, doc_id, at) per distinct window seed; adjacent windows usually share one."""
    for batch in iter_chunks(batches):
        words = Words(batch["text"])
        anchors = hash_word_ngrams(words.hashes(), choose_seed_length(min_words))
        row_idx, window_starts = words.windows(min_words)
        seeds = _winnow(anchors, min_words)[window_starts]
        distinct_idx = find_run_starts(seeds)
        row_idx = row_idx[distinct_idx]
        seeds = seeds[distinct_idx]
        yield pa.record_batch(
            {
                "anchor": anchors[seeds].view(np.int64),
                "doc_id": numbers(batch["doc_id"])[row_idx],
                "at": (seeds - words.offsets[row_idx]).astype(np.int32),
            }
        )


def cut_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (doc_id, start, end, excerpt) per ``wanted`` word range, clipping text at its end."""
    for batch in iter_chunks(batches):
        words = Words(batch["text"])
        row_idx, spans = _flatten_spans(batch["wanted"])
        first_byte = words.starts[words.offsets[row_idx] + spans["start"]]
        last_word = (
            words.offsets[row_idx] + np.minimum(spans["end"], words.counts[row_idx]) - 1
        )
        bounds, data = (
            np.column_stack([first_byte, words.ends[last_word]]),
            words.data.tobytes(),
        )
        keys = pa.record_batch({"doc_id": batch["doc_id"].take(row_idx), **spans})
        for start in range(0, len(row_idx), _EXCERPTS_PER_BATCH):
            excerpts = [
                data[a:b]
                for a, b in bounds[start : start + _EXCERPTS_PER_BATCH].tolist()
            ]
            yield keys.slice(start, len(excerpts)).append_column(
                "excerpt", pa.array(excerpts)
            )


def extend(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Compare each excerpt with its source word by word, at the alignment given by its seeds.

    Yields maximal matches of at least ``min_words`` words with a ``source_id``. Windows that match
    on the seed but not in full are yielded with a ``phrase`` hash instead.
    """
    for batch in iter_chunks(batches, "excerpt"):
        target = Words(batch["excerpt"])
        source = Words(batch["source_excerpt"])
        hashes = target.hashes()
        row_idx = offsets_to_parent_indices(target.offsets)
        pos = (
            np.arange(len(row_idx))
            - target.offsets[row_idx]
            + numbers(batch["start"])[row_idx]
        )
        source_pos = (
            pos + (numbers(batch["shift"]) - numbers(batch["source_start"]))[row_idx]
        )
        equal = (source_pos >= 0) & (source_pos < source.counts[row_idx])
        equal[equal] = (
            hashes[equal]
            == source.hashes()[(source.offsets[row_idx] + source_pos)[equal]]
        )

        run_starts = find_run_starts(np.where(equal, row_idx, -1))
        lengths = np.diff(run_starts, append=len(row_idx))
        is_repeat = equal[run_starts] & (lengths >= min_words)
        run_starts = run_starts[is_repeat]
        lengths = lengths[is_repeat]

        seed_len = choose_seed_length(min_words)
        cum_equal = lengths_to_offsets(equal)
        _, windows = target.windows(min_words)
        seeds = _winnow(hash_word_ngrams(hashes, seed_len), min_words)[windows]
        seed_matches = cum_equal[seeds + seed_len] - cum_equal[seeds] == seed_len
        windows = windows[
            seed_matches
            & (cum_equal[windows + min_words] - cum_equal[windows] < min_words)
        ]

        starts = np.concatenate([run_starts, windows])
        lengths = np.concatenate([lengths, np.full(len(windows), min_words)])
        is_partial = np.arange(len(starts)) >= len(run_starts)
        phrase_hashes = hash_word_ngrams(hashes, min_words)[starts].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": numbers(batch["doc_id"])[row_idx[starts]],
                "start": pos[starts].astype(np.int32),
                "end": (pos[starts] + lengths).astype(np.int32),
                "source_id": pa.array(
                    numbers(batch["source_id"])[row_idx[starts]], mask=is_partial
                ),
                "phrase": pa.array(phrase_hashes, mask=~is_partial),
            }
        )


def remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping ``matches`` into ``repeats``, and join the remaining words."""
    for batch in iter_chunks(batches):
        words = Words(batch["text"])
        row_idx, matches = _flatten_spans(batch["matches"])
        start, end = (
            words.offsets[row_idx] + matches[field] for field in ("start", "end")
        )
        order = np.argsort(start)
        start, end = start[order], end[order]
        first_idx = np.flatnonzero(
            start >= np.append(0, np.maximum.accumulate(end))[:-1]
        )
        row_idx, start, end = (
            row_idx[order][first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        )
        repeats = {
            "start": (start - words.offsets[row_idx]).astype(np.int32),
            "end": (end - words.offsets[row_idx]).astype(np.int32),
            "source_id": np.minimum.reduceat(matches["source_id"][order], first_idx),
        }
        remaining = np.delete(
            np.arange(words.offsets[-1]), expand_ranges(start, end - start)[1]
        )
        remaining = build_list_array(
            offsets_to_parent_indices(words.offsets)[remaining],
            words.strings(remaining),
            batch.num_rows,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(remaining, b" ").view(pa.string()),
                "n_words": words.counts,
                "n_removed": words.counts - numbers(remaining.value_lengths()),
                "repeats": build_list_array(
                    row_idx, pa.record_batch(repeats).to_struct_array(), batch.num_rows
                ),
            }
        )


def _winnow(anchors: np.ndarray, min_words: int) -> np.ndarray:
    """Return the position of the leftmost minimum anchor in the window starting at each word."""
    num_candidates = min_words - choose_seed_length(min_words) + 1
    padded = np.pad(anchors, (0, num_candidates))
    min_anchor = anchors.copy()
    best_step = np.zeros(len(anchors), dtype=np.int32)
    for step in range(1, num_candidates):
        candidate = padded[step : step + len(anchors)]
        np.maximum(best_step, (candidate < min_anchor) * np.int32(step), out=best_step)
        np.minimum(min_anchor, candidate, out=min_anchor)
    return np.arange(len(anchors)) + best_step


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    row_idx = offsets_to_parent_indices(
        lengths_to_offsets(numbers(spans.value_lengths().fill_null(0)))
    )
    flat = spans.flatten()
    return row_idx, dict(zip(flat.type.names, map(numbers, flat.flatten())))
