"""Test language model scores against byte-level and word-level reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from routelint.llm import likelihood, queries
from routelint.llm.kernels import ppm
from routelint.session import overridden
from tests.llm.support import (
    ascii_lower,
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

TRAINING_ROWS = [(n, generate_text(n, 60, 400)) for n in range(20)] + [
    (None, "Abracadabra é"),
    (3, None),
] * 2
SCORING_ROWS = [(n, generate_text(n, 60, 600).title()) for n in range(15, 25)] + [
    (30, "abra"),
    *edge_case_rows(),
]


def count_ngrams(text, order):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return Counter(
        (padded[i - order : i], padded[i]) for i in range(order, len(padded))
    )


def ppm_scores(training_texts, texts, order):
    trie = defaultdict(Counter)
    for text in training_texts:
        for (context, byte), count in count_ngrams(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][byte] += count

    def compute_probability(context, byte):
        probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                key: n
                for key, n in trie[context[backoff:]].items()
                if key not in excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded.update(counts)
        return probability / (256 - len(excluded))

    return [
        sum(
            count * math.log10(compute_probability(*ngram))
            for ngram, count in count_ngrams(text, order).items()
        )
        for text in texts
    ]


def unigram_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()
    for text in texts:
        frequencies = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        yield len(frequencies), sum(n > 0 for n in frequencies), total, score


@pytest.mark.parametrize(("order", "frequent"), [(4, 200), (2, 0), (6, 100_000)])
def test_ppm_matches_reference_trie_regardless_of_broadcast_size(
    spark, order, frequent
):
    model = likelihood.train_ppm(documents(spark, TRAINING_ROWS), order)
    with overridden(spark, {likelihood.FREQUENT_TOKENS.key: frequent}):
        scores = likelihood.score_ppm(documents(spark, SCORING_ROWS), model)
    texts = deduplicate_by_id(SCORING_ROWS)
    expected = ppm_scores([text for _, text in TRAINING_ROWS], texts.values(), order)
    assert_same_rows(scores.select("doc_id", "score"), zip(texts, expected))


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"xxa", b"xxx", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams, _ = ppm.byte_grams(pa.array(["abracadabra", "a brave bard", ""]), 3)
    trie = ppm.extend_trie(None, *np.unique(ngrams, return_counts=True), 3)
    continuations = int.from_bytes(context) << 8 | np.arange(256)
    assert (10 ** ppm.log_probabilities(trie, continuations)).sum() == pytest.approx(1)


def test_unigram_scores_match_reference(spark):
    training_rows = [*TRAINING_ROWS, (40, "x" * 200_000)]
    counts = likelihood.count_words(documents(spark, training_rows))
    with overridden(spark, {likelihood.FREQUENT_TOKENS.key: 50}):
        scores = likelihood.score_unigrams(documents(spark, SCORING_ROWS), counts)
    texts = deduplicate_by_id(SCORING_ROWS)
    expected = unigram_scores([text for _, text in training_rows], texts.values())
    assert_same_rows(scores, [(doc_id, *row) for doc_id, row in zip(texts, expected)])


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "abc")])
    model = likelihood.train_ppm(empty_docs)
    counts = likelihood.count_words(empty_docs)
    assert likelihood.score_ppm(
        single_doc, model
    ).first().bits_per_byte == pytest.approx(8)
    assert collect_sorted_rows(likelihood.score_unigrams(single_doc, counts)) == [
        (1, 2, 0, 0, 0.0)
    ]
    assert likelihood.score_ppm(empty_docs, model).isEmpty()
    assert likelihood.score_unigrams(empty_docs, counts).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", small_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    training_texts = [
        text for text, is_held_out in zip(texts.values(), held_out) if not is_held_out
    ]
    baselines = unigram_scores(training_texts, texts.values())
    scores = ppm_scores(training_texts, texts.values(), 4)
    expected = [
        (*key, *baseline, score)
        for *key, baseline, score in zip(texts, held_out, baselines, scores)
    ]
    assert_same_rows(
        queries.lm_scores(spark, small_dir).drop("bits_per_byte"), expected
    )
