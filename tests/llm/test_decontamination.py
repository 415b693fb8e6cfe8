"""Test containment search against a brute-force comparison of documents and benchmark items."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routelint import tuning
from routelint.llm import queries
from routelint.llm.crosscheck import BENCHMARK_DECONTAMINATION_SQL
from routelint.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from routelint.session import overridden
from tests.llm.support import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def make_items_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string()).selectExpr(
        "*", "0 AS size"
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_matches(rows, items, threshold):
    max_containment = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        doc_shingles = shingles(text)
        for item_id, item_shingles in (
            (item_id, shingles(item)) for item_id, item in items
        ):
            if (
                item_shingles
                and (
                    containment := len(doc_shingles & item_shingles)
                    / len(item_shingles)
                )
                >= threshold
            ):
                max_containment[doc_id, item_id] = max(
                    containment, max_containment.get((doc_id, item_id), 0)
                )
    return [(*pair, containment) for pair, containment in max_containment.items()]


@pytest.mark.parametrize(("threshold", "broadcast_rows"), [(0.75, 300_000), (0.4, 0)])
def test_containment_search_matches_brute_force(spark, threshold, broadcast_rows):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.choice([5, 8, 12, 20, 35, 140])))
        for item_id in range(30)
    ]
    rows = edge_case_rows()
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(2 + len(words) // 12)):
            words.insert(rng.randrange(len(words)), generate_text(doc_id, 40))
        rows.append(
            (doc_id, f"{generate_text(-doc_id - 0.5, 10 * doc_id)} {' '.join(words)}")
        )
    long_doc_suffix = " ".join(generate_text("long", 30_000).split()[-9:])
    items += [
        items[0],
        (0, items[1][1]),
        (None, long_doc_suffix),
        (40, None),
        (41, "?!"),
        (42, "one"),
    ]

    with overridden(spark, {tuning.HASHED_ROWS.key: broadcast_rows}):
        matches = find_benchmark_items(
            documents(spark, rows), make_items_df(spark, items), threshold
        )
        expected = brute_force_matches(rows, items, threshold)
        assert_same_rows(matches, expected)
    assert (9005, None, 1.0) in expected and any(
        containment < 1 for *_, containment in expected
    )


def test_matching_ignores_case_and_punctuation(spark):
    items = make_items_df(spark, [(7, "a b c d e f g h"), (3, "b c d e f g h i")])
    corpus = documents(
        spark, [(1, "So: A, b; C d\nE f-g h!"), (2, "a b c d e f"), (3, None)]
    )
    assert collect_sorted_rows(flag_contaminated(corpus, items)) == [
        (1, True, 2, 1.0, 7),
        (2, False, 0, 0.0, None),
        (3, False, 0, 0.0, None),
    ]
    assert_same_rows(drop_contaminated(corpus, items), corpus.where("doc_id > 1"))


@pytest.mark.parametrize("broadcast_rows", [300_000, 0])
def test_finds_items_shorter_than_a_shingle(spark, tmp_path, broadcast_rows):
    # Synthetic benchmark items and documents.
    items = ["a", "b c", "d e f", "g h i j", "k l m n o p", "天是什么颜色，为什么？"]
    texts = [
        f"{generate_text(1, 20)}: {item.upper()} {generate_text(2, 20)}"
        for item in items
    ]
    texts += ["x b c", "c b, d e x f, g h i, k l m n, aa", None]
    corpus = documents(spark, list(enumerate(texts)))
    benchmark = make_items_df(spark, list(enumerate(items)))
    expected = [(n, True, 1, 1.0, n) for n in range(6)]
    expected += [
        (6, True, 1, 1.0, 1),
        (7, False, 0, 0.0, None),
        (8, False, 0, 0.0, None),
    ]
    with overridden(spark, {tuning.HASHED_ROWS.key: broadcast_rows}):
        assert_same_rows(flag_contaminated(corpus, benchmark), expected)
        assert_same_rows(
            drop_contaminated(corpus, benchmark), corpus.where("doc_id > 6")
        )
    for name, df in {
        "documents": corpus,
        "benchmark": benchmark,
        "labels": corpus,
    }.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    assert sorted(run_sql(BENCHMARK_DECONTAMINATION_SQL, tmp_path)) == expected


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert find_benchmark_items(
        documents(spark, rows), make_items_df(spark, items)
    ).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.benchmark_decontamination(spark, medium_dir)
    assert_same_rows(result, run_sql(BENCHMARK_DECONTAMINATION_SQL, medium_dir))
