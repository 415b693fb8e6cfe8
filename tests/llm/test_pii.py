"""Test PII detection: base spans against reference regexes, and spans added by weak supervision.

All names, numbers, addresses and credentials here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from routelint.llm import queries
from routelint.llm.pii import BASE_KINDS, find_personal_data
from routelint.llm.pii.label_model import fit_label_model
from tests.llm.support import deduplicate_by_id, documents, edge_case_rows, run_sql
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *(
        "a.b@c.org",
        "x@y",
        "@",
        ".",
        "-",
        "+",
        "_",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "(",
        ")",
        "0",
        "7",
    ),
    *(
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "4111 1111-1111 1111",
        "4111111111111112",
    ),
    *("+1 (555) 010-9999", "+49", "word"),
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii_values(spark, texts):
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(400)
    ] + edge_case_rows()
    rows += [
        (500, "a@b.c_d@e.f+g@h.i"),
        (501, "1 " * 20_000),
        (502, "a@b" + ".c" * 20_000),
    ]
    result_rows = find_personal_data(documents(spark, rows)).collect()
    actual = {
        row.doc_id: [span[:3] for span in row.spans if span.is_base]
        for row in result_rows
    }
    assert len(result_rows) == len(actual)
    assert actual == {
        doc_id: find_reference_spans(text)
        for doc_id, text in deduplicate_by_id(rows).items()
    }


def test_weak_supervision_adds_spans_when_labeling_functions_agree(spark):
    cases = {
        "Dear Maria Quill, thanks": [("name", "Maria Quill")],
        "she lives at 12 Fable Street now": [("address", "12 Fable Street")],
        "password=3fa9c01d77be4a6f90 set": [("secret", "3fa9c01d77be4a6f90")],
        "SSN 412-55-0198.": [("ssn", "412-55-0198")],
        "call (415) 555-0142": [("local_phone", "(415) 555-0142")],
        "call +1 (415) 555-0142": [("phone", "+1 (415) 555-0142")],
        "commit 3fa9c01d77be4a6f90 landed": [],
        "the Apache License, Version 2.0 of 2004": [],
        "order 000-12-3456 and 4111111111111112": [],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_frequent_invalid_card_numbers_are_not_flagged(spark):
    texts = [
        "pay 4111111111111111 now",
        "see 4111111111111112 here",
        "in 1999 then",
    ] * 300
    assert (
        detect_pii_values(spark, texts)
        == [[("card", "4111111111111111")], [], []] * 300
    )


def test_expectation_maximisation_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 3)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.25] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros(len(counts), dtype=bool))
    assert model.share == pytest.approx(0.3, abs=0.03)
    assert model.reliabilities[:, 1, 2] / 0.75 == pytest.approx(accuracies, abs=0.04)


def test_empty_tables_and_texts_have_no_spans(spark):
    assert detect_pii_values(spark, []) == []
    assert detect_pii_values(spark, [None, ""]) == [[], []]


def test_query_counts_and_hashes_base_spans(spark, medium_dir):
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", medium_dir):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.personal_data(spark, medium_dir)
    assert_same_rows(result.drop("spans"), expected)
    ids_without_digit_runs = run_sql(
        "SELECT doc_id FROM documents WHERE text !~ '(?s).*[0-9]{2}.*'", medium_dir
    )
    assert not set(ids_without_digit_runs) & set(
        result.where("spans <> ''").select("doc_id").collect()
    )
