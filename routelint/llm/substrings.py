"""Cross-document substring deduplication using seed-and-extend matching.

1. Winnowing selects one short seed in every window of ``min_words`` words. The choice depends only
   on the window, so equal windows get equal seeds. About a quarter of word positions are seeds.
2. Documents are joined on the seed hashes (anchors). Each occurrence is paired only with the
   anchor's first occurrence, so a passage shared by a million documents yields a million pairs.
3. Seeds on the same diagonal of a pair are extended in both directions by comparing nearby words.
4. A window may differ from its anchor's first occurrence but still duplicate a later one. Both then
   fail step 3, so the few failed windows are compared with each other to find the remaining matches.

Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.errors import SettingError
from routelint.llm.corpus import deduplicate_by_id, select_texts
from routelint.llm.kernels import repeats
from routelint.llm.staging import scratch_space, stage
from routelint.operators.joins import lookup_join

# Long matches are extended in overlapping chunks of this many words, and merged afterwards.
CHUNK_WORDS = 512


def remove_repeated_passages(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Returns one row per document with ``text`` (the remaining words, joined by spaces), ``n_words``,
    ``n_removed`` and ``repeats``: the maximal duplicate word ranges (start, end), each with the
    ``source_id`` of the earliest matched document.

    Duplicates are detected against the original input, so the first occurrence is always kept.
    Repeats within a single document are ignored. Null or empty texts have no words, and long texts
    are not truncated. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input
    returns no rows.
    """
    if min_words < 1:
        raise SettingError("min_words must be at least 1")
    texts = deduplicate_by_id(select_texts(documents))
    with scratch_space(texts.sparkSession) as persist_result:
        seed_ranges = stage(_find_seed_ranges(texts, min_words))
        extended = stage(_extend_seed_matches(seed_ranges, texts, min_words))
        matches = persist_result(
            extended.where("source_id < doc_id")
            .drop("phrase")
            .unionByName(_match_failed_windows(extended.where("phrase IS NOT NULL")))
            .groupBy("doc_id")
            .agg(expr("collect_list(struct(start, end, source_id)) AS matches"))
        )
    return texts.join(matches, "doc_id", "left").mapInArrow(
        repeats.remove_matches,
        "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
        "repeats ARRAY<STRUCT<start INT, end INT, source_id BIGINT>>",
    )


def _find_seed_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return pairs of document and source word ranges that share seeds at offset ``shift``."""
    seeds = texts.mapInArrow(
        partial(repeats.pick_seeds, min_words=min_words),
        "anchor BIGINT, doc_id BIGINT, at INT",
    )
    shared_seeds = stage(
        lookup_join(
            seeds, stage(_first_doc_per_shared_key(seeds, "anchor")), ["anchor"]
        )
    )
    first_occurrences = (
        shared_seeds.where("doc_id = source_id")
        .groupBy("anchor")
        .agg(expr("min(at) AS source_at"))
    )
    max_extension = min_words - repeats.choose_seed_length(min_words)
    return (
        lookup_join(shared_seeds, first_occurrences, ["anchor"])
        .where("doc_id <> source_id OR at <> source_at")
        .selectExpr("*", "source_at - at AS shift", f"at div {CHUNK_WORDS} AS stretch")
        .groupBy("doc_id", "source_id", "shift", "stretch")
        .agg(
            expr(f"greatest(min(at) - {max_extension}, 0) AS start"),
            expr(f"max(at) + {min_words} AS end"),
            expr(f"greatest(min(source_at) - {max_extension}, 0) AS source_start"),
            expr(f"max(source_at) + {min_words} AS source_end"),
        )
        .drop("stretch")
    )


def _extend_seed_matches(
    seed_ranges: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Compare the excerpts of each range pair, extracting each distinct range only once."""
    doc_cols = ["doc_id", "start", "end"]
    source_cols = ["source_id", "source_start", "source_end"]
    ranges_by_doc = (
        seed_ranges.select(doc_cols)
        .union(seed_ranges.select(source_cols))
        .distinct()
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(start, end)) AS wanted"))
    )
    excerpts = stage(
        texts.join(ranges_by_doc, "doc_id").mapInArrow(
            repeats.cut_excerpts, "doc_id BIGINT, start INT, end INT, excerpt BINARY"
        )
    )
    pairs = lookup_join(
        seed_ranges, excerpts.toDF(*source_cols, "source_excerpt"), source_cols
    ).join(excerpts, doc_cols)
    return pairs.mapInArrow(
        partial(repeats.extend, min_words=min_words),
        "doc_id BIGINT, start INT, end INT, source_id BIGINT, phrase BIGINT",
    )


def _match_failed_windows(windows: DataFrame) -> DataFrame:
    matched = lookup_join(
        windows.drop("source_id"),
        _first_doc_per_shared_key(windows, "phrase"),
        ["phrase"],
    )
    return matched.where("doc_id > source_id").drop("phrase")


def _first_doc_per_shared_key(occurrences: DataFrame, key: str) -> DataFrame:
    """Return the smallest ``doc_id`` as ``source_id`` for each key found in multiple documents."""
    return (
        occurrences.groupBy(key)
        .agg(expr("min(doc_id) AS source_id"), expr("max(doc_id) AS last_id"))
        .where("source_id < last_id")
        .drop("last_id")
    )
