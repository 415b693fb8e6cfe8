"""Proposing, labelling and classifying spans over a corpus.

Texts are read once. Only positions, votes and traits are shuffled or stored, never the values.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routelint.llm.corpus import bind_expr, deduplicate_by_id, select_texts
from routelint.llm.pii.kinds import ENTITY_TYPES, LABELERS, FEATURES
from routelint.llm.pii.label_model import train_classifier
from routelint.llm.staging import stage

CONTEXT_CHARS = 24


def find_personal_data(documents: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Per document: ``spans`` of (kind, start, end, is_base, probability), by kind, then start.

    Positions count code points from 0, the end excluded. Base spans are the well-formed e-mail
    addresses, IP addresses, card numbers and international phone numbers, and are always reported.
    Any other candidate is reported if the classifier, trained on this corpus's votes, gives it
    ``min_probability`` and it overlaps no base span.

    Null and empty texts have no spans, and long ones are searched whole. Null and repeated ids
    follow ``one_per_id``. An empty table gives no rows.
    """
    texts = deduplicate_by_id(select_texts(documents))
    candidates = stage(_extract_candidates(texts))
    names = ", ".join(repr(kind.name) for kind in ENTITY_TYPES)
    span = f"struct(array({names})[kind_no] AS kind, start, end, is_base, probability) AS span"
    spans = (
        candidates.withColumn("probability", expr(_fit_probability_sql(candidates)))
        .where(col("is_base") | (col("probability") >= min_probability))
        .transform(_drop_base_span_overlaps)
        .groupBy("doc_id")
        .agg(expr(f"sort_array(collect_list(struct(kind_no, {span}))).span AS spans"))
    )
    found = texts.select("doc_id").join(spans, "doc_id", "left")
    return found.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Every match of every kind, with its position, votes and traits.

    SQL can't list where a pattern matches. It can list the matches and the gaps between them, and
    a running sum of their lengths gives the positions.
    """

    def matches_of(kind_no: int) -> str:
        kind = ENTITY_TYPES[kind_no]
        candidate = f"""struct(
            {kind_no} AS kind_no, i AS match_no, value AS value, length(gaps[i]) AS gap,
            lower(right(gaps[i], {CONTEXT_CHARS})) AS before, left(gaps[i + 1], 1) AS after)"""
        gaps = f"if(size(found) > 0, split(text, r'{kind.pattern}', -1), NULL)"
        found = f"regexp_extract_all(text, r'{kind.pattern}', 0)"
        return bind_expr(
            "found",
            f"if(present[{needs.index(kind.needs)}], {found}, array())",
            bind_expr("gaps", gaps, f"transform(found, (value, i) -> {candidate})"),
        )

    def by_kind(field: str) -> str:
        cases = (
            f"WHEN {number} THEN {getattr(kind, field)}"
            for number, kind in enumerate(ENTITY_TYPES)
        )
        return f"CASE kind_no {' '.join(cases)} END AS {field}"

    needs = sorted({kind.needs for kind in ENTITY_TYPES})
    present = ", ".join(f"text RLIKE r'{pattern}'" for pattern in needs)
    matches = f"concat({', '.join(map(matches_of, range(len(ENTITY_TYPES))))})"
    voted = texts.selectExpr(
        "doc_id", f"inline({bind_expr('present', f'array({present})', matches)})"
    ).selectExpr(
        "doc_id",
        "kind_no",
        "match_no",
        "gap",
        "length(value) AS length",
        *map(by_kind, ("is_base", *LABELERS)),
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )
    end = "sum(gap + length) OVER (PARTITION BY doc_id, kind_no ORDER BY match_no)"
    placed = voted.withColumn("end", expr(end)).withColumn(
        "start", expr("end - length")
    )
    return placed.drop("match_no", "gap", "length")


def _fit_probability_sql(candidates: DataFrame) -> str:
    """SQL for the probability that a candidate is personal data, with one classifier per kind."""
    histogram = (
        candidates.groupBy("kind_no", "is_base", *LABELERS, *FEATURES).count().collect()
    )
    cases = [
        f"WHEN {kind_no} THEN {train_classifier(list(rows)).log_odds_sql()}"
        for kind_no, rows in groupby(sorted(histogram), key=lambda row: row.kind_no)
    ]
    return f"1 / (1 + exp(-CASE kind_no {' '.join(cases)} END))" if cases else "0D"


def _drop_base_span_overlaps(spans: DataFrame) -> DataFrame:
    """The base spans, and the others that overlap none of them."""
    reach = "max(if(is_base, end, 0)) OVER (PARTITION BY doc_id ORDER BY start)"
    next_base = (
        "min(if(is_base, start, NULL)) OVER (PARTITION BY doc_id ORDER BY start DESC)"
    )
    is_clear = expr(f"{reach} <= start AND coalesce({next_base} >= end, true)")
    return spans.withColumn("is_clear", is_clear).where("is_base OR is_clear")
