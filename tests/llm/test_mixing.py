"""Test source mixing against hand-computed targets and check that the schedule is fair."""

from collections import Counter
from itertools import accumulate

import pytest

from routelint.llm import queries
from routelint.llm.mixing import mix_documents, plan_mix
from tests.llm.support import deduplicate_by_id, documents, edge_case_rows, split_words
from tests.support.compare import assert_same_rows, collect_sorted_rows

# Sources sort by code point, nulls last, so cycling the weights 1, 2, 3 assigns 1, 2, 3, 1, 2.
DOCUMENTS_PER_SOURCE = {"Z": 60, "a": 11, "b": 2, "é": 17, None: 10}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = Counter(DOCUMENTS_PER_SOURCE).elements()
    return documents(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)], "source"
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, (1, 2, 3))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(mix):
    # Source b is capped at 60 words. Redistributing its excess pushes the null source over its
    # cap of 300, which leaves 160 words per unit of weight for the rest.
    targets = {"Z": 160.0, "a": 320.0, "b": 60.0, "é": 160.0, None: 300.0}
    assert_same_rows(mix.sources.select("source", "target"), targets.items())
    assert_same_rows(mix.usage().groupBy("source").sum("taken"), targets.items())


def test_no_document_is_repeated_before_its_source_is_exhausted(mix):
    copy_counts = mix.usage().groupBy("source", "copies").count()
    expected = [("Z", 0, 44), ("Z", 1, 16), ("a", 2, 1), ("a", 3, 10), ("b", 3, 2)]
    assert_same_rows(copy_counts, [*expected, ("é", 0, 1), ("é", 1, 16), (None, 3, 10)])


def test_every_schedule_prefix_has_target_proportions(mix):
    targets = dict(collect_sorted_rows(mix.sources.select("source", "target")))
    schedule = (
        mix.schedule.join(mix.documents.drop("size"), "doc_id")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule[:-1]),
    ]
    sampled_words = Counter()
    for row in schedule:
        sampled_words[row.source] += row.size
        for source, target in targets.items():
            assert abs(sampled_words[source] - target * row.finish_time) <= 10 + 1e-9


def test_schedule_is_independent_of_partitioning(corpus, mix):
    assert_same_rows(plan_mix(corpus.repartition(5), (1, 2, 3)).schedule, mix.schedule)


def test_named_weights_exclude_unlisted_sources_and_repeat_full_rows(corpus):
    mixed = mix_documents(corpus, {"b": 1, None: 5, "unknown": 9}, max_epochs=2)
    assert mixed.columns == corpus.columns
    assert_same_rows(
        mixed, 2 * collect_sorted_rows(corpus.where("source = 'b' OR source IS NULL"))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, "s" if split_words(text) else None)
        for doc_id, text in edge_case_rows()
    ]
    usage = plan_mix(documents(spark, rows, "source"), (1,)).usage()
    expected = [
        (doc_id, len(split_words(text)))
        for doc_id, text in deduplicate_by_id(rows).items()
    ]
    assert_same_rows(usage.select("doc_id", "taken"), expected)


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, [], "source"), (1,)).usage().isEmpty()


def test_query_meets_every_target_within_one_document(spark, medium_dir):
    rows = queries.source_mixing(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
