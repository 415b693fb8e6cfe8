"""Test substring deduplication against a brute-force sliding-window search."""

import pytest

from routelint.llm import queries
from routelint.llm.crosscheck import SUBSTRING_DEDUP_SQL
from routelint.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_same_rows


def brute_force_duplicate_spans(rows, width):
    seen_windows = set()
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = [
            i for i, window in enumerate(windows) if window in seen_windows
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, " ".join(remaining_words), len(words), len(removed_positions)
        seen_windows.update(windows)


@pytest.mark.parametrize(("min_words", "vocabulary"), [(13, 2), (4, 7)])
def test_removal_matches_brute_force(spark, min_words, vocabulary):
    # With such a small vocabulary, most seed n-grams first occur outside the repeated passage.
    rows = [(seed, generate_text(seed, 7 * seed, vocabulary)) for seed in range(40)]
    rows += [(50, "so " * 30), (51, "so " * 2000), (52, "so " * 12), *edge_case_rows()]
    rows.append((9500, " ".join(generate_text("long", 30_000).split()[777:2777])))
    result = remove_repeated_passages(documents(spark, rows), min_words)
    assert_same_rows(
        result.drop("repeats"), brute_force_duplicate_spans(rows, min_words)
    )


def test_duplicate_spans_are_maximal_and_reference_source_document(spark):
    passage = generate_text("passage", 1200).split()
    rows = [
        (1, " ".join(["first", *passage])),
        (2, "\n".join(["a", "b", *passage, "c", *passage[5:18], "d", *passage[40:52]])),
    ]
    first, second = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert first.repeats == []
    assert second.repeats == [(2, 1202, 1), (1203, 1216, 1)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.substring_dedup(spark, medium_dir)
    assert_same_rows(result, run_sql(SUBSTRING_DEDUP_SQL, medium_dir))
