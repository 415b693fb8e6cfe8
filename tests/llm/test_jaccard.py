"""Test the partition-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from routelint.llm import jaccard, queries
from routelint.llm.crosscheck import JACCARD_JOIN_SQL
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
from tests.support.compare import assert_same_rows


def brute_force_clusters(rows, threshold, width):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]


def near_duplicate_rows():
    """Generate near-duplicates on both sides of the similarity threshold and size band bounds."""
    rng = random.Random(1)
    boilerplate = generate_text("boilerplate", 15)
    texts = []
    for length in (3, 5, 7, 8, 9, 12, 13, 19, 21, 36, 40, 66, 75, 130, 150, 520):
        for _ in range(14):
            words = generate_text(length, length).split()
            del words[length - rng.randrange(length // 3 + 1) :]
            for _ in range(rng.randrange(length // 25 + 2)):
                words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words) + f" {boilerplate}" * (length % 3 == 0))
    texts += [
        f"{generate_text(-n - 0.5, n % 9)} {boilerplate}".upper() for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("threshold", "width", "tile_shingles", "lane_probes", "crowd_sets"),
    [
        (Fraction(3, 4), 5, 65_536, 256, 256),
        (Fraction(3, 5), 2, 60, 3, 256),
        (Fraction(3, 4), 3, 200, 5, 2),
    ],
)
def test_clusters_match_brute_force(
    spark, threshold, width, tile_shingles, lane_probes, crowd_sets
):
    rows = (
        near_duplicate_rows()
        + edge_case_rows()
        + [(9500, generate_text("long", 24_000)), (9501, "ONE")]
    )
    limits = {
        jaccard.TILE_SHINGLES.key: tile_shingles,
        jaccard.LANE_PROBES.key: lane_probes,
        jaccard.HOT_KEY_SETS.key: crowd_sets,
    }
    with overridden(spark, limits):
        clusters = jaccard.cluster_near_duplicates(
            documents(spark, rows), float(threshold), width
        )
    assert_same_rows(clusters, brute_force_clusters(rows, threshold, width))


def test_clusters_are_unchanged_without_link_counting(spark):
    rows = near_duplicate_rows() + edge_case_rows()
    with overridden(
        spark, {jaccard.TILE_SHINGLES.key: 200, jaccard.HOT_KEY_SETS.key: 1}
    ):
        clusters = jaccard.cluster_near_duplicates(
            documents(spark, rows), count_links=False
        )
    assert_same_rows(
        clusters, [row[:3] for row in brute_force_clusters(rows, Fraction(3, 4), 5)]
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    # The last document is an outlier: linked to all the others, but outside their group's radius.
    rows = [(n, f"{generate_text('page', 100)} visitor{n // 2}") for n in range(3000)]
    rows.append((3000, f"{generate_text('page', 100)} {generate_text('comment', 20)}"))
    probe_counts = []
    original_verify = jaccard._verified_links

    def count_and_verify(probes, *args):
        probe_counts.append(probes.count())
        return original_verify(probes, *args)

    monkeypatch.setattr(jaccard, "_verified_links", count_and_verify)
    with overridden(spark, {jaccard.TILE_SHINGLES.key: 1000}):
        clusters = jaccard.cluster_near_duplicates(documents(spark, rows))
    assert_same_rows(
        clusters.groupBy("component_id", "n_links").count(), [(0, 3000, 3001)]
    )
    # The 1,500 shingle sets fill 146 tiles. They probe only the outlier's tile, and the outlier
    # probes all 147.
    assert sum(probe_counts) <= 1500 + 147


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    # Sets of 3, 4 and 5 shingles link at similarities of exactly 0.75 and 0.8; 2/3 is too low.
    rows = [(5, "a b c d e f g h"), (6, "a b c d e f g"), (4, "a b c d e f g h i")]
    corpus = documents(spark, [*rows, (7, "a b c d e f"), (8, None), (9, "")])
    deduplicated = jaccard.drop_near_duplicates(corpus.union(corpus))
    assert_same_rows(deduplicated, corpus.where("doc_id NOT IN (5, 6)"))


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.jaccard_join(spark, medium_dir), run_sql(JACCARD_JOIN_SQL, medium_dir)
    )
