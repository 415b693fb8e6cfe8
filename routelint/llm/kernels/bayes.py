"""Naive Bayes kernels that count and score hashed character n-grams.

A batch is represented as two sparse matrices, texts by words and words by n-grams, so n-grams are
computed only once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from routelint.kernels.arrays import numbers
from routelint.llm.kernels.text import iter_chunks, extract_terms

MAX_NGRAM_LENGTH = 4
UNDETERMINED = "und"

_FIBONACCI_FACTOR = np.uint32(0x9E3779B1)


def count_grams(
    batches: Iterator[pa.RecordBatch],
    labels: Sequence[str],
    hash_bits: int,
    most_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts as (cell, uses) for a matrix of labels by hash buckets.

    Counts are flushed whenever a task has buffered more than ``most_rows`` matrix rows.
    """
    counts: dict[int, np.ndarray] = {}
    for batch in iter_chunks(batches):
        vocabulary, text_idx, vocab_idx = extract_terms(batch["text"])
        word_idx, buckets = _hash_ngrams(vocabulary, hash_bits)
        text_labels = numbers(pc.index_in(batch["lang"], pa.array(labels, pa.string())))
        token_labels = text_labels[text_idx]
        for label in np.unique(text_labels).tolist():
            word_counts = np.bincount(
                vocab_idx[token_labels == label], minlength=len(vocabulary)
            )
            row = np.bincount(
                buckets, word_counts.astype(float).take(word_idx), 1 << hash_bits
            )
            counts[label] = counts.get(label, 0) + row
            if len(counts) > most_rows:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def classify(
    batches: Iterator[pa.RecordBatch],
    labels: Sequence[str],
    log_priors: np.ndarray,
    log_likelihoods: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield (key, lang_pred, score) per text, and the top log joint probability as ``evidence``."""
    matrix = log_likelihoods.value
    label_names = pa.array(labels, pa.string())
    for batch in iter_chunks(batches):
        vocabulary, text_idx, vocab_idx = extract_terms(batch["text"])
        word_idx, buckets = _hash_ngrams(vocabulary, matrix.shape[1].bit_length() - 1)
        log_joint = np.empty((len(labels), batch.num_rows))
        for label, row in enumerate(matrix):
            word_scores = np.bincount(word_idx, row.take(buckets), len(vocabulary))
            log_joint[label] = np.bincount(
                text_idx, word_scores.take(vocab_idx), batch.num_rows
            )
        # Every n-gram length covers the same characters, so average to avoid overcounting them.
        log_joint = log_joint / MAX_NGRAM_LENGTH + log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}")
        predictions = label_names.take(log_joint.argmax(axis=0))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                "score": posterior * numbers(has_letter),
                "evidence": log_joint.max(axis=0),
            }
        )


def _flush_counts(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        label, row = counts.popitem()
        buckets = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": label * len(row) + buckets, "uses": row[buckets].astype(np.int64)}
        )


def _hash_ngrams(
    words: pa.StringArray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, hash bucket) per n-gram, padding each word with a space on both sides."""
    padded = f" {'  '.join(words.to_numpy(False))} " if len(words) else ""
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_idx = np.repeat(np.arange(len(words)), numbers(pc.utf8_length(words)) + 2)
    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    ngram_word_idx, buckets = [], []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _FIBONACCI_FACTOR
        within_word = word_idx[: len(hashes)] == word_idx[offset:]
        ngram_word_idx.append(word_idx[offset:][within_word])
        buckets.append(hashes[within_word] >> 32 - hash_bits)
    return np.concatenate(ngram_word_idx), np.concatenate(buckets, dtype=np.int64)
