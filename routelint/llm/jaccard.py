"""An exact Jaccard self-join on word shingles, by partitioning the universe of shingles.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (VLDB 2015). Similar sets differ in at most H shingles. Shingles are hashed into segments,
whose number depends on the set's size band. An exact-match lookup on a segment rules out one
difference, and a 1-deletion lookup rules out a second. Any H + 1 such lookups find every match,
so each set picks the cheapest and avoids the hot segments caused by boilerplate.

1. Prefilter: most sets have H + 1 unique segments. They cannot match anything and are skipped.
2. Deduplicate the remaining sets, and index each distinct set with its 1-deletion variants.
3. Group large clusters of near-duplicates into cliques (the ``circle`` column): sets within half
   the maximum distance of one centre. Jaccard distance obeys the triangle inequality, so one
   comparison per set proves that all members are linked to each other.
4. Store similar sets together in tiles. Posting lists reference tiles, so a group is never expanded
   into pairs. Lookups are allocated by posting list length.
5. Verify each full set against the candidate tiles outside its own clique.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, mode

from routelint.errors import SettingError
from routelint.llm.corpus import deduplicate_by_id, select_texts
from routelint.llm.kernels import pigeonhole
from routelint.llm.staging import scratch_space, stage
from routelint.operators.graph import connected_components
from routelint.operators.joins import lookup_join, materialize_with_join_hint
from routelint.tuning import IntSetting

# Average number of shingles per tile, and number of probes that one task compares with one tile.
TILE_SHINGLES = IntSetting("spark.routelint.tileShingles", 65_536)
LANE_PROBES = IntSetting("spark.routelint.laneProbes", 256)

# A segment shared by more than this many sets is a hot key, and is used to seed cliques.
HOT_KEY_SETS = IntSetting("spark.routelint.crowdSets", 256)

_POSTING_LIST_KEYS = ("signature", "is_whole")


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets, with A-Z lower-cased,
    is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``n_links`` is the number of directly linked documents. If ``count_links`` is
    false, ``n_links`` is omitted; the clusters are the same, but a clique may then include every
    set linked to its centre, even if those sets are not linked to each other.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no
    shingles and no links. Long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Empty input returns no rows.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise SettingError(
            "threshold must be above 0.5 and at most 1, and shingle_words positive"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1000)
    closeness = (1 + exact_threshold) / 2 if count_links else exact_threshold
    texts = deduplicate_by_id(select_texts(documents))
    with scratch_space(texts.sparkSession) as keep_result:
        prefiltered = stage(_prefilter_documents(texts, exact_threshold, shingle_words))
        candidates = prefiltered.where("content IS NOT NULL")
        duplicate_groups = stage(
            candidates.groupBy("content").agg(
                expr("min(doc_id) AS doc_id"), expr("count(*) AS copies")
            )
        )
        sets = stage(
            candidates.drop("content").join(duplicate_groups.drop("content"), "doc_id")
        )
        links = stage(_find_similarity_edges(sets, exact_threshold, closeness))
        columns = "doc_id", "n_shingles"
        clustered = lookup_join(
            candidates, _assign_components(duplicate_groups, links), ["content"]
        )
        singletons = prefiltered.where("content IS NULL").selectExpr(
            *columns, "doc_id", "0L"
        )
        result = clustered.select(*columns, "component_id", "n_links").union(singletons)
        return keep_result(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` per ``cluster_near_duplicates`` cluster."""
    clusters = cluster_near_duplicates(
        documents, threshold, shingle_words, count_links=False
    )
    duplicate_ids = clusters.where("doc_id <> component_id").select("doc_id")
    return deduplicate_by_id(documents).join(
        materialize_with_join_hint(duplicate_ids), "doc_id", "anti"
    )


def _prefilter_documents(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each document's shingle count, plus the set and its digest for match candidates."""
    options = {"threshold": threshold, "width": width}
    unique_segment_counts = stage(
        texts.mapInArrow(
            partial(pigeonhole.leading_segments, **options),
            "signature BIGINT, doc_id BIGINT",
        )
        .groupBy("signature")
        .agg(expr("min(doc_id) AS doc_id"), expr("count(*) AS holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(
            expr("count_if(signature & 1 = 0) AS private_even"),
            expr("count_if(signature & 1 = 1) AS private_odd"),
        )
    )
    return (
        texts.join(unique_segment_counts, "doc_id", "left")
        .fillna(0, ["private_even", "private_odd"])
        .mapInArrow(
            partial(pigeonhole.screened_sets, **options),
            "doc_id BIGINT, n_shingles BIGINT, shingles BINARY",
        )
        .withColumn(
            "content",
            expr("if(length(shingles) > 0, unhex(sha2(shingles, 256)), NULL)"),
        )
    )


def _find_similarity_edges(
    sets: DataFrame, threshold: Fraction, closeness: Fraction
) -> DataFrame:
    """Return (doc_id, leader, links): edges spanning the clusters, with partial link counts."""
    postings = stage(_build_shared_postings(sets, threshold))
    cliques = stage(_build_cliques(postings, sets, closeness))
    tiles = stage(_assign_tiles(postings, sets, cliques))
    index = stage(
        postings.join(materialize_with_join_hint(tiles), "doc_id")
        .select(*_POSTING_LIST_KEYS, "circle", "tile")
        .distinct()
    )
    visits = stage(
        _assign_probe_tiles(_select_cheapest_lookups(postings, index), index, tiles)
    )
    return _verified_links(visits, tiles, sets, threshold).union(
        _count_intra_clique_links(cliques)
    )


def _build_cliques(
    postings: DataFrame, sets: DataFrame, closeness: Fraction
) -> DataFrame:
    """Return (doc_id, copies, circle) for sets with similarity >= ``closeness`` to their centre.

    A set's centre is the mode of the minimum ``doc_id`` of each of its hot segments.
    """
    hot_postings = postings.where(
        f"is_whole AND NOT is_empty AND wholes > {HOT_KEY_SETS.get(sets.sparkSession)}"
    )
    min_doc_ids = hot_postings.groupBy("signature").agg(expr("min(doc_id) AS first_id"))
    centre_assignments = (
        lookup_join(hot_postings, min_doc_ids, ["signature"])
        .groupBy("doc_id")
        .agg(mode("first_id", deterministic=True).alias("circle"))
    )
    centres = sets.selectExpr("doc_id AS circle", "shingles AS centre")
    return (
        lookup_join(sets.join(centre_assignments, "doc_id"), centres, ["circle"])
        .where("length(centre) div 2 <= length(shingles)")
        .select("doc_id", "copies", "circle", "shingles", "centre")
        .mapInArrow(
            partial(pigeonhole.close_to_centre, closeness=closeness),
            "doc_id BIGINT, copies BIGINT, circle BIGINT",
        )
    )


def _count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each set's links within its clique: one per document of every other member set."""
    totals = cliques.groupBy("circle").agg(
        expr("min(doc_id) AS leader"), expr("sum(copies) AS documents")
    )
    return lookup_join(cliques, totals, ["circle"]).selectExpr(
        "doc_id", "leader", "documents - copies"
    )


def _assign_probe_tiles(
    lookups: DataFrame, index: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return (doc_id, tile) probes, joining by clique first to prune a set's own in one step."""
    lookups_with_clique = lookups.join(
        tiles.selectExpr("doc_id", "circle AS own_circle"), "doc_id"
    )
    clique_index = index.select(*_POSTING_LIST_KEYS, "circle").distinct()
    cross_clique = lookup_join(
        lookups_with_clique, clique_index, _POSTING_LIST_KEYS
    ).where("(circle = own_circle) IS NOT TRUE")
    candidate_tiles = lookup_join(
        cross_clique, index, [*_POSTING_LIST_KEYS, "circle"], match_nulls=True
    )
    return candidate_tiles.select("doc_id", "tile").distinct()


def _verified_links(
    visits: DataFrame, tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each probe against its tile. Hot tiles are replicated across salt buckets (lanes)."""
    lane_counts = visits.groupBy("tile").agg(
        expr(f"ceil(count(*) / {LANE_PROBES.get(sets.sparkSession)}) AS lanes")
    )
    members = lookup_join(tiles, lane_counts, ["tile"]).selectExpr(
        "doc_id",
        "tile",
        "explode(sequence(0L, lanes - 1)) AS lane",
        "false AS is_probe",
    )
    probes = lookup_join(visits, lane_counts, ["tile"]).selectExpr(
        "doc_id", "tile", "pmod(xxhash64(doc_id, tile), lanes)", "true"
    )
    return (
        lookup_join(members.union(probes), sets, ["doc_id"])
        .repartition("tile", "lane")
        .sortWithinPartitions("tile", "lane", "is_probe")
        .mapInArrow(
            partial(pigeonhole.verify, threshold=threshold),
            "doc_id BIGINT, leader BIGINT, links BIGINT",
        )
    )


def _build_shared_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the index entries that match another, with their signature's ``wholes`` count."""
    entries = sets.select("doc_id", "shingles").mapInArrow(
        partial(pigeonhole.index_entries, threshold=threshold),
        "signature BIGINT, is_whole BOOLEAN, is_empty BOOLEAN, doc_id BIGINT, segment INT, "
        "spare INT",
    )
    shared_signatures = stage(
        entries.groupBy("signature")
        .agg(
            expr("count_if(is_whole) AS wholes"),
            expr("count_if(NOT is_whole) AS deletions"),
        )
        .where("wholes > 0 AND wholes + deletions > 1")
        .drop("deletions")
    )
    return lookup_join(entries, shared_signatures, ["signature"])


def _select_cheapest_lookups(postings: DataFrame, index: DataFrame) -> DataFrame:
    """Return each set's (doc_id, signature, is_whole) lookups, skipping the most expensive.

    A level 1 lookup finds identical segments. Level 2 finds segments with one shingle added or
    removed; it is only useful together with level 1, so its cost includes both.
    """
    list_lengths = index.groupBy("signature").agg(
        expr("count_if(is_whole) AS as_whole"),
        expr("count_if(NOT is_whole) AS as_deletion"),
    )
    equal = (
        "struct(1 AS level, true AS is_whole, if(wholes > 1, as_whole, 0) AS length)"
    )
    longer = "struct(2 AS level, false AS is_whole, as_deletion AS length)"
    shorter = "struct(2 AS level, true AS is_whole, as_whole AS length)"
    lookups_expr = f"inline(if(is_whole, array({equal}, {longer}), array({shorter})))"
    cost_expr = """if(
        level = 1,
        sum(if(level = 1, length, 0)) OVER (PARTITION BY doc_id, segment),
        sum(length) OVER (PARTITION BY doc_id, segment))"""
    rank_expr = "dense_rank() OVER (PARTITION BY doc_id ORDER BY price DESC, level DESC, segment)"
    return (
        lookup_join(postings.where("spare IS NOT NULL"), list_lengths, ["signature"])
        .repartition("doc_id")
        .selectExpr("doc_id", "segment", "spare", "signature", lookups_expr)
        .withColumn("price", expr(cost_expr))
        .withColumn("rank", expr(rank_expr))
        .where("rank > spare AND length > 0")
        .select("doc_id", "signature", "is_whole")
    )


def _assign_tiles(
    postings: DataFrame, sets: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return (doc_id, circle, tile), grouping sets by clique or else by most frequent segment.

    The number of tiles in each group depends on its total shingle count.
    """
    top_segments = (
        postings.where("is_whole AND NOT is_empty")
        .groupBy("doc_id")
        .agg(expr("max(struct(wholes, signature)).signature AS top"))
    )
    group_key_expr = (
        "if(circle IS NULL, coalesce(top, xxhash64(doc_id)), xxhash64(circle)) AS home"
    )
    keyed_sets = (
        sets.join(top_segments, "doc_id", "left")
        .join(cliques.drop("copies"), "doc_id", "left")
        .selectExpr("doc_id", "circle", "n_shingles", group_key_expr)
    )
    tile_counts = keyed_sets.groupBy("home").agg(
        expr(f"ceil(sum(n_shingles) / {TILE_SHINGLES.get(sets.sparkSession)}) AS parts")
    )
    return lookup_join(
        keyed_sets, tile_counts.where("parts > 1"), ["home"], "left"
    ).selectExpr(
        "doc_id",
        "circle",
        "xxhash64(home, pmod(xxhash64(doc_id), coalesce(parts, 1))) AS tile",
    )


def _assign_components(duplicate_groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return (content, component_id, n_links) for each group of identical sets."""
    # connected_components co-locates edges by position, so use the leader's id as a coordinate.
    edges = links.where("doc_id <> leader").selectExpr(
        "leader AS src", "doc_id AS dst", "double(leader) AS x", "0D AS y"
    )
    components = connected_components(edges).selectExpr("node AS doc_id", "component")
    link_counts = links.groupBy("doc_id").agg(expr("sum(links) AS links"))
    return (
        duplicate_groups.join(components, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .selectExpr(
            "content",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
