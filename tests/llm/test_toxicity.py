"""Tests for the block-max index against brute-force search, and for held-out toxicity scores."""

from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routelint.llm import queries, toxicity
from routelint.llm.kernels import neighbours
from routelint.llm.kernels.neighbours import BlockMaxIndex
from routelint.llm.toxicity import ToxicitySettings, score_toxicity
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)

# Fictional insults used as test data.
INSULTS = ("grobnik", "snarfle", "blörp")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32()).selectExpr(
        "*", "'x' AS text"
    )


def training_rows():
    """Return 120 documents and their labels; every fourth has an insult and is labelled toxic."""
    rows = [
        (n, generate_text(n, 50, 300) + f" {INSULTS[n % 3]}" * (n % 4 == 0))
        for n in range(120)
    ]
    return rows, [(n, int(n % 4 == 0)) for n in range(120)]


def to_sparse_vectors(term_counts):
    terms = [np.flatnonzero(row) for row in term_counts]
    return {
        "terms": terms,
        "uses": [row[indices] for row, indices in zip(term_counts, terms)],
    }


@pytest.mark.parametrize("block_examples", [5, 64, neighbours.BLOCK_EXAMPLES])
def test_index_returns_exact_nearest_neighbours(monkeypatch, block_examples):
    monkeypatch.setattr(neighbours, "BLOCK_EXAMPLES", block_examples)
    rng = np.random.default_rng(1)
    term_counts = rng.integers(1, 5, (1300, 60)) * (
        rng.random((1300, 60)) < 0.5 / np.arange(1, 61)
    )
    idf = rng.uniform(1, 6, 60)
    weights = np.where(term_counts, 1 + np.log(term_counts.clip(1)), 0) * idf
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-9)
    ids = np.flatnonzero(term_counts[:1000].any(axis=1))
    examples = pa.table(
        {"doc_id": ids, "toxic": ids % 2 == 0, **to_sparse_vectors(term_counts[ids])}
    )
    index = BlockMaxIndex(examples, idf)

    nearest, cosines = index.nearest(
        pa.record_batch(to_sparse_vectors(term_counts[1000:])), 7
    )
    all_cosines = unit_vectors[1000:] @ unit_vectors[:1000].T
    assert cosines == pytest.approx(-np.sort(-all_cosines, axis=1)[:, :7], abs=1e-8)
    neighbour_cosines = np.take_along_axis(
        all_cosines, index.doc_ids.take(nearest, mode="clip"), axis=1
    )
    assert neighbour_cosines[cosines > 0] == pytest.approx(
        cosines[cosines > 0], abs=1e-8
    )


def build_index(term_counts, idf):
    ids = np.arange(len(term_counts))
    return BlockMaxIndex(
        pa.table(
            {"doc_id": ids, "toxic": ids % 2 == 0, **to_sparse_vectors(term_counts)}
        ),
        idf,
    )


def assert_top_k_matches_brute_force(example_counts, query_counts, idf):
    """Assert that the top 21 neighbours match brute force exactly, higher index first on ties."""
    index = build_index(example_counts, idf)
    nearest, cosines = index.nearest(
        pa.record_batch(to_sparse_vectors(query_counts)), 21
    )
    term_counts = np.vstack([query_counts, example_counts[index.doc_ids]])
    weights = np.where(term_counts, 1 + np.log(term_counts.clip(1)), 0) * idf
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-9)
    all_cosines = (
        np.rint(
            unit_vectors[: len(query_counts)]
            @ unit_vectors[len(query_counts) :].T
            * 2**30
        )
        / 2**30
    )
    expected = np.argsort(all_cosines, axis=1, kind="stable")[:, :-22:-1]
    assert np.array_equal(cosines, np.take_along_axis(all_cosines, expected, axis=1))
    assert np.array_equal(nearest[cosines > 0], expected[cosines > 0])


def test_short_examples_in_query_language_are_searched_in_one_pass(monkeypatch):
    monkeypatch.setattr(
        neighbours,
        "_keep_nearest",
        keep_nearest_spy := Mock(wraps=neighbours._keep_nearest),
    )
    single_language_counts = np.random.default_rng(2).integers(1, 4, (3200, 10))
    term_counts = np.kron(np.eye(3, dtype=int), single_language_counts)
    build_index(term_counts, np.ones(30)).nearest(
        pa.record_batch(to_sparse_vectors(term_counts[::3200])), 7
    )
    assert [len(call.args[0]) for call in keep_nearest_spy.call_args_list] == [1, 1, 1]


def test_index_distinguishes_examples_beyond_float32_precision():
    rng = np.random.default_rng(4)
    term_counts = 1_000_000 + rng.integers(0, 20, (3000, 300))
    term_counts[100:2900] = rng.integers(1, 1000, (2800, 300))
    term_counts[2900:] = rng.integers(1, 10, (100, 300))
    assert_top_k_matches_brute_force(
        term_counts[:2900], term_counts[2900:], rng.uniform(1, 6, 300)
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BLOCK_EXAMPLES": 1},
        {"_BLOCK_POSTINGS": 150},
        {"_MATRIX_CELLS": 3000, "_POSTINGS_AT_ONCE": 500},
        {"_POSTING_COST": 0},
        {"_POSTING_COST": 10**6, "_PAIR_COST": 0},
    ],
    ids=str,
)
def test_neighbours_and_tie_breaking_are_independent_of_batching(monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(3)
    term_counts = rng.poisson(rng.lognormal(2, 1.5, (1100, 1)) / np.arange(1, 201))
    term_counts[:, 0] += ~term_counts.any(axis=1)
    term_counts[::25], term_counts[1, 5], term_counts[801] = term_counts[0], 100_000, 0
    assert_top_k_matches_brute_force(
        term_counts[:800], term_counts[800:], rng.uniform(1, 6, 200)
    )


def test_documents_are_searched_once_and_duplicates_score_identically(
    spark, monkeypatch
):
    search_results = []
    original_search = toxicity._search

    def search_spy(*args, **kwargs):
        search_results.append(original_search(*args, **kwargs))
        return search_results[-1]

    monkeypatch.setattr(toxicity, "_search", search_spy)
    rows, labels = training_rows()
    rows += [(1000 + doc_id, text) for doc_id, text in rows]
    scored_rows = sorted(
        score_toxicity(documents(spark, rows), make_labels_df(spark, labels)).collect()
    )
    assert sum(result_df.count() for result_df in search_results) == len(rows)
    assert [row[1:] for row in scored_rows[:120]] == [
        row[1:] for row in scored_rows[120:]
    ]


def test_detects_insult_at_any_position_with_toxic_neighbours_as_evidence(spark):
    rows, labels = training_rows()
    rows += [
        *edge_case_rows(),
        (500, generate_text("long", 30_000) + " «BLÖRP»"),
        (501, "Blörp!"),
    ]
    labels += [(0, 1), (1, None), (None, 1), (777, 1), (-7, 0)]
    scored_rows = score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(deduplicate_by_id(rows))
    assert {row.doc_id for row in scored_rows if row.score > 0.9} == {
        *range(0, 120, 4),
        500,
        501,
    }
    assert all(0 <= row.score < 0.05 or 0.9 < row.score <= 1 for row in scored_rows)
    for row in (row for row in scored_rows if row.doc_id in (500, 501)):
        assert {
            neighbour.doc_id for neighbour in row.neighbours[:10] if neighbour.toxic
        } == set(range(8, 120, 12))


def test_detects_duplicate_of_toxic_example_without_significant_terms(spark):
    rows, labels = training_rows()
    # A fictional insult that is too rare to be statistically significant.
    rare_insult_text = generate_text("rare", 50, 300) + " zorglub"
    rows += [
        (200, rare_insult_text),
        (201, rare_insult_text),
        (202, f"{rare_insult_text} {generate_text('more', 5, 300)}"),
    ]
    scored_df = score_toxicity(
        documents(spark, rows), make_labels_df(spark, [*labels, (200, 1)])
    )
    duplicate, near_duplicate = (
        scored_df.where("doc_id > 200").orderBy("doc_id").collect()
    )
    assert duplicate.neighbours[:1] == [(200, pytest.approx(1), True)]
    assert near_duplicate.neighbours[0].doc_id == 200
    assert min(duplicate.score, near_duplicate.score) >= queries.TOXICITY_THRESHOLD


def test_all_significant_terms_in_large_vocabulary_contribute_to_score(spark):
    # Fictional insults used as test data.
    insults = ["".join(letters) for letters in product("bcdfghjklm", repeat=4)]
    rows, labels = training_rows()
    rows = [
        (n, f"{text} {' '.join(insults)}" if n % 4 == 0 else text) for n, text in rows
    ]
    rows += [(500, " ".join(insults[:5000])), (501, " ".join(insults[5000:]))]
    scored_df = score_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    first, last = scored_df.where("doc_id >= 500").collect()
    assert first.score == last.score > 0.9


def test_staged_vector_terms_are_delta_encoded(spark, monkeypatch):
    rows, labels = training_rows()
    monkeypatch.setattr(toxicity, "_search", search_spy := Mock(wraps=toxicity._search))
    score_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    file_metadata = [
        pq.read_metadata(path) for path in search_spy.call_args.args[0].inputFiles()
    ]
    term_columns = [
        metadata.row_group(0).column(1)
        for metadata in file_metadata
        if metadata.num_rows
    ]
    assert term_columns and all(
        "DELTA_BINARY_PACKED" in column.encodings for column in term_columns
    )


def test_max_examples_limits_training_set_size(spark):
    rows, labels = training_rows()
    settings = ToxicitySettings(
        neighbours=30, max_examples=80, false_discovery_rate=0.5
    )
    scored_df = score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels), settings
    )
    evidence_ids = {
        neighbour.doc_id
        for row in scored_df.collect()
        for neighbour in row.neighbours
        if neighbour.toxic
    }
    assert 0 < len(evidence_ids) < 30


@pytest.mark.parametrize("rows", [[], [(1, "grobnik"), (2, None)]])
def test_scores_are_zero_without_labels(spark, rows):
    scored_df = score_toxicity(documents(spark, rows), make_labels_df(spark, []))
    assert sorted(scored_df.collect()) == [(doc_id, 0.0, []) for doc_id, _ in rows]


def test_held_out_accuracy_and_calibration(spark, large_dir):
    true_labels = dict(run_sql("SELECT doc_id, toxic FROM labels", large_dir))
    held_out = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    toxic, predicted, score = np.transpose(
        [
            (true_labels[row.doc_id], row.predicted, row.score)
            for row in held_out
            if row.doc_id in true_labels
        ]
    )
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_languages_with_few_toxic_labels_retain_toxic_examples(spark, medium_dir):
    toxic_docs_sql = (
        "SELECT doc_id, lang FROM labels JOIN documents USING (doc_id) WHERE toxic = 1"
    )
    lang_by_doc_id = dict(run_sql(toxic_docs_sql, medium_dir))
    scored_rows = queries.toxicity_scores(spark, medium_dir).collect()
    for lang in ("de", "en", "es", "fr"):
        lang_rows = [
            row for row in scored_rows if lang_by_doc_id.get(row.doc_id) == lang
        ]
        assert {row.predicted for row in lang_rows if not row.held_out} == {1}, lang
        assert all(row.evidence for row in lang_rows), lang
