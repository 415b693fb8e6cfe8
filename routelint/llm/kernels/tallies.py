"""Tokenizer-agnostic kernels for counting tokens and summing token values per text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from routelint.kernels.arrays import numbers
from routelint.llm.kernels.text import Words, iter_chunks

# Maps texts to a flat token array and per-text offsets. Each text must produce at least one token.
Tokenizer = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_MAX_BUFFERED_COUNTS = 2_000_000


def word_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, ending each text with an empty token."""
    words = Words(pc.ascii_lower(texts))
    num_words = words.offsets[-1]
    words_with_eos = pa.concat_arrays([words.strings(), pa.array([b""])])
    tokens = words_with_eos.take(
        np.insert(np.arange(num_words), words.offsets[1:], num_words)
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


def count_tokens(
    batches: Iterator[pa.RecordBatch], split: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield partial (token, uses) counts, pre-aggregated within the task in a bounded buffer."""
    buffer: list[pa.StructArray] = []
    for batch in iter_chunks(batches):
        buffer.append(pc.value_counts(split(batch["text"])[0]))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def sum_frequent(
    batches: Iterator[pa.RecordBatch], split: Tokenizer, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the values of each text's frequent tokens using a broadcast lookup table.

    Yields (doc_id, n_tokens, total, rest), where ``rest`` lists the tokens not in the table.
    """
    frequent_tokens = frequent.value["token"]
    values = numbers(frequent.value["value"])
    for batch in iter_chunks(batches):
        tokens, offsets = split(batch["text"])
        encoded = tokens.dictionary_encode()
        lookup = np.full(len(encoded.dictionary) + 1, np.nan)
        lookup[
            numbers(pc.index_in(frequent_tokens, encoded.dictionary).fill_null(-1))
        ] = values
        token_values = lookup.take(numbers(encoded.indices))
        unmatched_idx = np.flatnonzero(np.isnan(token_values))
        token_values[unmatched_idx] = 0
        unmatched_offsets = pa.array(
            np.searchsorted(unmatched_idx, offsets), pa.int32()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "total": np.add.reduceat(token_values, offsets[:-1]),
                "rest": pa.ListArray.from_arrays(
                    unmatched_offsets, tokens.take(unmatched_idx)
                ),
            }
        )


def _merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
    tokens, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = tokens.dictionary_encode()
    totals = np.bincount(numbers(encoded.indices), numbers(counts)).astype(np.int64)
    return pa.record_batch({"token": encoded.dictionary, "uses": totals})
