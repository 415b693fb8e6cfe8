"""Test quality metrics against brute force, and the policies and ablations that use them."""

import re
from collections import Counter

import pytest

from routelint.errors import SettingError
from routelint.llm import quality, queries
from routelint.llm.crosscheck import QUALITY_RULES_SQL
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_physical_plan

CLEAN_TEXT = generate_text(1, 60) + "."
PHRASE = generate_text(2, 9)

# Synthetic texts with deliberate quality defects.
QUALITY_CASES = [
    (1, CLEAN_TEXT),
    (2, generate_text(3, 19) + "."),
    (3, generate_text(3, 20) + "."),
    (4, f"{PHRASE} {generate_text(4, 41)} {PHRASE} end."),
    (5, f"{PHRASE} {generate_text(4, 40)} {PHRASE} end."),
    (6, CLEAN_TEXT.replace(" ", "# ", 7)),
    (7, CLEAN_TEXT.upper()),
    (8, CLEAN_TEXT.upper().replace(" ", "# ", 7)),
]


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        *QUALITY_CASES,
        *((100 + length, "a " * length) for length in (7, 8, 9, 5000)),
        *((200 + seed, generate_text(seed, 90, vocabulary=2)) for seed in range(10)),
        (300, "a\na\n \n \n\na \na\r\na\r\n<b>"),
    ]
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    expected = [(doc_id, *measure(text)) for doc_id, text in rows]
    assert_same_rows(metrics.select(metrics.columns[:6]), expected)


def test_policies_apply_to_stored_metrics(spark, tmp_path):
    quality.compute_quality_metrics(documents(spark, QUALITY_CASES)).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics = spark.read.parquet(str(tmp_path / "ledger"))
    assert collect_sorted_rows(
        quality.apply_policy(metrics).where("NOT kept").select("doc_id", "reasons")
    ) == [
        (2, "too_few_words"),
        (5, "repeated_phrases"),
        (6, "symbol_heavy"),
        (7, "mostly_capitals"),
        (8, "symbol_heavy,mostly_capitals"),
    ]
    strict_accepted = quality.apply_policy(metrics, quality.STRICT).where("kept")
    assert collect_sorted_rows(strict_accepted.select("doc_id", "policy")) == [
        (1, "strict-1"),
        (4, "strict-1"),
    ]


def test_ablations_report_marginal_effect_of_each_rule(spark):
    report = quality.compute_rule_ablations(
        quality.compute_quality_metrics(documents(spark, QUALITY_CASES))
    )
    assert collect_sorted_rows(report.where("n_failing > 0").drop("policy")) == [
        ("brief", False, 2, 1, 20),
        ("mostly_capitals", True, 2, 1, 60),
        ("repeated_phrases", True, 1, 1, 59),
        ("symbol_heavy", True, 2, 1, 60),
        ("too_few_words", True, 1, 1, 19),
    ]


def test_filter_preserves_columns_without_python_udf_or_shuffle(spark):
    corpus = documents(spark, edge_case_rows())
    accepted = quality.filter_accepted(corpus)
    assert accepted.columns == corpus.columns
    assert_same_rows(
        accepted.select("doc_id"), [(9005,), (9007,), (9007,), (9008,), (None,)]
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(accepted))


def test_empty_input_returns_no_metrics_or_ablations(spark):
    metrics = quality.compute_quality_metrics(documents(spark, []))
    assert metrics.isEmpty() and quality.compute_rule_ablations(metrics).isEmpty()


def test_policy_rejects_unknown_rules():
    with pytest.raises(SettingError, match="too_long"):
        quality.Policy("mine-1", ("too_long",))


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.quality_rules(spark, medium_dir)
    assert_same_rows(result, run_sql(QUALITY_RULES_SQL, medium_dir))
