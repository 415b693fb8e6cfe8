"""Detect short benchmark items in long documents using size-partitioned MinHash containment.

Jaccard similarity is unsuitable because an item is a tiny part of the document that leaks it. The
metric is containment: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by shingle count, in powers of two. A partition's maximum size determines
   how many shingles a match may be missing, and its bottom-k MinHash signatures are slightly longer
   than that. A match must therefore share signature hashes, so there are no false negatives. An
   item shorter than a shingle becomes one narrower shingle, with a separate partition per width.
2. A document's sketch holds its smallest hashes under the same permutation: those up to the largest
   signature hash of the partitions whose items it is long enough to contain. Each document is
   shingled once per distinct item shingle width.
3. Sketches are joined with signatures, and pairs that share enough hashes become candidates.
4. Candidates are verified against the exact shingles.

Everything is plain Spark SQL. Signatures are broadcast if small enough and shuffled otherwise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from routelint.errors import SettingError
from routelint.llm.corpus import (
    bind_expr,
    deduplicate_by_id,
    sliding_window_expr,
    select_texts,
)
from routelint.llm.staging import stage
from routelint.operators.joins import lookup_join, materialize_with_join_hint

# Minimum number of signature hashes a match shares. A single hit is often just a common phrase.
MIN_SHARED_HASHES = 3

# Tokenization ignores case, punctuation and whitespace, which often change when an item is quoted.
_WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0)"


def find_benchmark_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for pairs with containment of at least ``threshold``.

    ``items`` has ``item_id`` and ``text``. An item shorter than a shingle matches wherever all its
    words appear consecutively. Null, empty and wordless texts match nothing, and long texts are
    not truncated. Null and duplicate document IDs are handled by ``deduplicate_by_id``. Items with
    the same ID, including null, are variants of one item, and only the best match is reported. If
    either table is empty, so is the result.
    """
    return _search(
        deduplicate_by_id(select_texts(documents)), items, threshold, shingle_words
    )


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count ``n_items`` and best match.

    The best match has the highest ``containment``, with ties broken by the smallest ``item_id``.
    Without a match, these are 0 and null. Edge cases are handled as in ``find_benchmark_items``.
    """
    texts = deduplicate_by_id(select_texts(documents))
    match_stats = (
        _search(texts, items, threshold, shingle_words)
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS n_items"),
            expr("max(containment) AS containment"),
            expr("min(struct(-containment, item_id)).item_id AS item_id"),
        )
    )
    flagged = texts.select("doc_id").join(match_stats, "doc_id", "left")
    return flagged.fillna(0, ["n_items", "containment"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment", "item_id"
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns."""
    documents = deduplicate_by_id(documents)
    matches = _search(select_texts(documents), items, threshold, shingle_words)
    return documents.join(
        materialize_with_join_hint(matches.select("doc_id").distinct()),
        "doc_id",
        "anti",
    )


def _search(
    texts: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise SettingError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    item_signatures = stage(
        _build_item_signatures(
            items, Fraction(threshold).limit_denominator(1000), width
        )
    )
    upper_bounds = _signature_upper_bounds(item_signatures) or {width: []}
    candidates = stage(_find_candidates(texts, item_signatures, upper_bounds))
    return _verify_candidates(candidates, texts, item_signatures, list(upper_bounds))


def _build_item_signatures(
    items: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute the shingles, size partition and signature of each distinct item text."""

    def min_overlap_expr(size: str) -> str:
        return f"({threshold.numerator}L * {size} - 1) div {threshold.denominator} + 1"

    signature_size = (
        f"int(upper_size - ({min_overlap_expr('upper_size')}) + {MIN_SHARED_HASHES})"
    )
    hashes = "sort_array(transform(shingles, shingle -> xxhash64(shingle)))"
    is_short = f"size(words) BETWEEN 1 AND {width - 1}"
    shingles = f"if({is_short}, array(concat_ws(' ', words)), {_shingles_expr(width)})"
    return (
        items.selectExpr("item_id", "string(text) AS text")
        .distinct()
        .selectExpr(
            "item_id",
            "monotonically_increasing_id() AS wording",
            f"least(size({_WORDS}), {width}) AS width",
            f"array_distinct({_concat_word_arrays_expr(shingles)}) AS shingles",
        )
        .withColumn("size", F.size("shingles"))
        .where("size > 0")
        .withColumn("needed", expr(min_overlap_expr("size")))
        .withColumn("upper_size", expr("shiftleft(1L, length(bin(size))) - 1"))
        .withColumn("signature", expr(f"slice({hashes}, 1, {signature_size})"))
    )


def _signature_upper_bounds(item_signatures: DataFrame) -> dict[int, list[str]]:
    """Return SQL for each partition's largest signature hash, keyed by shingle width.

    Each expression is null if the document has too few ``hashes`` to match that partition.
    """
    partition_stats = item_signatures.groupBy("width", "upper_size").agg(
        expr("min(needed) AS needed"), expr("max(array_max(signature)) AS ceiling")
    )
    upper_bounds: dict[int, list[str]] = {}
    for width, _, min_overlap, max_hash in sorted(partition_stats.collect()):
        upper_bounds.setdefault(width, []).append(
            f"if(size(hashes) >= {min_overlap}, {max_hash}L, NULL)"
        )
    return upper_bounds


def _find_candidates(
    texts: DataFrame, item_signatures: DataFrame, upper_bounds: dict[int, list[str]]
) -> DataFrame:
    """Return the (doc_id, wording) pairs that share enough signature hashes to be candidates.

    A pair may be missing at most as many signature hashes as a match may be missing shingles.
    """

    def sketch_expr(width: int) -> str:
        max_hash = (
            f"array_max(array({', '.join(['bigint(NULL)', *upper_bounds[width]])}))"
        )
        smallest_hashes = bind_expr(
            "ceiling", max_hash, "filter(hashes, value -> value <= ceiling)"
        )
        return bind_expr(
            "hashes", _shingles_expr(width, "xxhash64({})"), smallest_hashes
        )

    sketch = _concat_word_arrays_expr(*map(sketch_expr, upper_bounds))
    signature_hashes = item_signatures.selectExpr(
        "wording",
        "size(signature) - size + needed AS least_hits",
        "explode(signature) AS value",
    )
    return (
        texts.selectExpr("doc_id", f"explode(array_distinct({sketch})) AS value")
        .join(materialize_with_join_hint(signature_hashes), "value")
        .groupBy("doc_id", "wording", "least_hits")
        .count()
        .where("count >= least_hits")
        .select("doc_id", "wording")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    item_signatures: DataFrame,
    widths: list[int],
) -> DataFrame:
    candidate_docs = texts.join(
        materialize_with_join_hint(candidates.select("doc_id").distinct()),
        "doc_id",
        "semi",
    )
    doc_shingles = candidate_docs.selectExpr(
        "doc_id",
        f"explode(array_distinct({_concat_word_arrays_expr(*map(_shingles_expr, widths))})) AS shingle",
    )
    group_columns = ["doc_id", "item_id", "wording", "size", "needed"]
    return (
        lookup_join(candidates, item_signatures, ["wording"])
        .selectExpr(*group_columns, "explode(shingles) AS shingle")
        .join(doc_shingles, ["doc_id", "shingle"], "semi")
        .groupBy(group_columns)
        .count()
        .where("count >= needed")
        .groupBy("doc_id", "item_id")
        .agg(expr("max(count / size) AS containment"))
    )


def _shingles_expr(width: int, template: str = "{}") -> str:
    """Return SQL applying ``template`` to each shingle of ``words``, including duplicates."""
    return sliding_window_expr("words", width, template.format("concat_ws(' ', {})"))


def _concat_word_arrays_expr(*arrays: str) -> str:
    """Return SQL that concatenates ``arrays``, with ``words`` bound to the tokenized text."""
    return bind_expr(
        "words", f"coalesce({_WORDS}, array())", f"concat({', '.join(arrays)})"
    )
