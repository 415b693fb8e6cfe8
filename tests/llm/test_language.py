"""Test language identification against unhashed naive Bayes and on held-out documents."""

import math
import re
from collections import Counter

import pytest

from routelint.llm import language, queries
from routelint.llm.language import fit_languages, identify_languages
from tests.llm.support import documents, edge_case_rows, generate_text, run_sql
from tests.support.compare import assert_same_rows, collect_sorted_rows

TRAINING_ROWS = [
    (1, "The road is long and the night is dark.", "en"),
    (2, "There is nothing on the other side", "en"),
    (3, "Die Straße ist lang, und die Nächte sind dunkel.", "de"),
    (4, "Дорога длинная, а ночь темна", "ru"),
    (5, "Nobody labelled this: Straße Straße", None),
    (None, None, "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(documents(spark, TRAINING_ROWS, "lang"), hash_bits=22)


def grams(text):
    padded_words = (
        f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [
        w[i : i + n]
        for w in padded_words
        for n in range(1, 5)
        for i in range(len(w) - n + 1)
    ]


def naive_bayes(text):
    priors = Counter(lang for *_, lang in TRAINING_ROWS if lang)
    counts_by_lang = {lang: Counter() for lang in priors}
    for _, example, lang in TRAINING_ROWS:
        counts_by_lang.get(lang, Counter()).update(grams(example))
    vocabulary = set().union(*counts_by_lang.values())
    scores = {
        lang: priors[lang]
        * math.prod(
            ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))) ** 0.25
            for ngram in grams(text)
            if ngram in vocabulary
        )
        for lang, counts in counts_by_lang.items()
    }
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(scores[best_lang] / sum(scores.values()), rel=1e-4)


def test_posteriors_match_naive_bayes(spark, model):
    texts = ["the night", "NÄCHTE—und", "«ДОРОГА»", "lang", "is ist", "漢字"]
    predicted = identify_languages(documents(spark, list(enumerate(texts))), model)
    assert collect_sorted_rows(predicted) == [
        (n, *naive_bayes(text)) for n, text in enumerate(texts)
    ]


def test_edge_case_rows_are_scored_and_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [*edge_case_rows(), (1, "😀 — ²́")]
    predicted = identify_languages(documents(spark, rows), model)
    assert predicted.where("score BETWEEN 0 AND 1").count() == len(rows)
    undetermined = [(doc_id, "und", 0.0) for doc_id in (-7, 1, 9001, 9002, 2**40)]
    assert_same_rows(predicted.where("lang_pred = 'und'"), undetermined)


def test_long_text_is_not_truncated(spark, model):
    text = "the road " * 20_000 + "die Straße " * 300_000
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_ties_resolve_to_first_label_in_sort_order(spark):
    corpus = documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang")
    predicted = identify_languages(corpus, fit_languages(corpus))
    assert collect_sorted_rows(predicted) == [(1, "a", 0.5), (2, "a", 0.5)]


def test_handles_empty_input(spark, model):
    empty_docs = documents(spark, [], "lang")
    assert identify_languages(empty_docs, model).isEmpty()
    predicted = identify_languages(
        documents(spark, [(1, "word")]), fit_languages(empty_docs)
    )
    assert collect_sorted_rows(predicted) == [(1, "und", 0.0)]


def test_model_too_large_to_broadcast_gives_same_predictions(spark, monkeypatch):
    training_docs = documents(
        spark, [*TRAINING_ROWS, (6, TRAINING_ROWS[3][1], "tied")], "lang"
    )
    scoring_docs = documents(
        spark, [(1, "ночь"), (2, "is ist"), (3, "lang"), *edge_case_rows()]
    )
    broadcast_result = collect_sorted_rows(
        identify_languages(scoring_docs, fit_languages(training_docs))
    )
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 4000)
    blockwise_result = identify_languages(scoring_docs, fit_languages(training_docs))
    assert collect_sorted_rows(blockwise_result) == [
        (*row[:2], pytest.approx(row[2])) for row in broadcast_result
    ]
    assert blockwise_result.where("doc_id = 1").first().lang_pred == "ru"


def test_many_rare_labels_do_not_reduce_hash_buckets(spark, monkeypatch):
    rare_label_rows = [(10 + n, generate_text(n, 3), f"q{n}") for n in range(300)]
    corpus = documents(spark, TRAINING_ROWS + rare_label_rows, "lang").coalesce(1)
    scoring_docs = documents(
        spark, [(n, generate_text(f"unseen {n}", 3)) for n in range(50)]
    )
    blockwise_result = collect_sorted_rows(
        identify_languages(scoring_docs, fit_languages(corpus))
    )
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 26)
    broadcast_result = collect_sorted_rows(
        identify_languages(scoring_docs, fit_languages(corpus))
    )
    assert blockwise_result == [
        (*row[:2], pytest.approx(row[2])) for row in broadcast_result
    ]


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(run_sql("SELECT doc_id, lang FROM documents", medium_dir))
    held_out = queries.language_id(spark, medium_dir).where("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
