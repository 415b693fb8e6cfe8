"""Spatial relationships between whole lines: proximity and collinear overlap."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.functions.planar import Segment, distance, dot_product, is_collinear
from routelint.functions.shapes import HAS_SEGMENT
from routelint.functions.values import double, struct
from routelint.operators.grid import A, B, SegmentSet, join_candidates, join_near
from routelint.operators.joins import (
    lookup_join,
    salted_join,
    materialize_with_join_hint,
)
from routelint.operators.segments import COORDINATES, segments
from routelint.sources.small import empty_table
from routelint.sources.workspace import materialize

# Number of heading buckets used as an extra join key when finding overlaps in skewed data.
HEADING_BUCKETS = 256

_LINE_COLUMNS = ("objectid", "length_m", "stack")


@dataclass(frozen=True)
class LineSet:
    """Lines prepared for spatial joins.

    No grid can separate lines with identical geometry. When skew is detected, they are therefore
    deduplicated, keeping the lowest objectid in each group. ``stack`` is the number of lines a
    segment represents, and ``copies`` lists the removed duplicates.
    """

    segments: SegmentSet
    copies: DataFrame
    may_have_copies: bool

    @classmethod
    def of(
        cls, lines: DataFrame, drawn: SegmentSet | None = None, **attributes: str
    ) -> LineSet:
        """Index lines. Their segments include ``attributes``, on which duplicates must also match.

        ``drawn`` optionally supplies the precomputed segments, with objectid and vertex_no.
        """
        lines = lines.selectExpr(
            "objectid", "shape", *(f"{v} AS {k}" for k, v in attributes.items())
        )
        columns = ("objectid", "vertex_no", *attributes)
        drawn = drawn or SegmentSet.measure(segments(lines, *columns))
        segment_set = drawn.carrying(*columns, "1L AS stack")
        if not segment_set.crowded:
            empty_df = empty_table(lines.sparkSession, "copy BIGINT, original BIGINT")
            return cls(segment_set, empty_df, may_have_copies=False)
        duplicates = _find_duplicate_lines(lines, list(attributes))
        deduplicated = materialize(
            lines.join(duplicates, "objectid", "left")
            .where("coalesce(original = objectid, true)")
            .selectExpr(*lines.columns, "coalesce(stack, 1) AS stack")
        )
        copies = duplicates.where("original <> objectid").selectExpr(
            "objectid AS copy", "original"
        )
        segment_set = SegmentSet.measure(segments(deduplicated, *columns, "stack"))
        return cls(segment_set, copies, may_have_copies=True)

    def with_copies(self, df: DataFrame, id_column: str = "objectid") -> DataFrame:
        """Replicate each row for the removed duplicates of the line identified by ``id_column``."""
        if not self.may_have_copies:
            return df
        df = materialize(df)
        joined = salted_join(
            self.copies, df.selectExpr("*", f"{id_column} AS original"), "original"
        )
        replicated = joined.selectExpr(
            *("copy" if name == id_column else name for name in df.columns)
        )
        return df.union(replicated)


def junctions(lines: SegmentSet) -> DataFrame:
    """Return segment endpoints (``x``, ``y``) shared by several lines, with each ``objectid``.

    Aggregation finds these without a self-join, which matters at high-degree junctions. Without
    skew the spatial join finds them more cheaply, so the result is empty.
    """
    if not lines.crowded:
        schema = "objectid BIGINT, x DOUBLE, y DOUBLE, first_objectid BIGINT"
        return empty_table(lines.rows.sparkSession, schema)
    endpoints = lines.rows.selectExpr("objectid", "stack(2, x1, y1, x2, y2) AS (x, y)")
    shared_endpoints = materialize_with_join_hint(
        endpoints.groupBy("x", "y")
        .agg(
            expr("min(objectid) AS first_objectid"),
            expr("max(objectid) AS last_objectid"),
        )
        .where("first_objectid < last_objectid")
        .drop("last_objectid")
    )
    return materialize(lookup_join(endpoints, shared_endpoints, ["x", "y"]))


def find_proximity_links(lines: LineSet, max_distance: float) -> DataFrame:
    """Return edges (src, dst, x, y) between lines at most ``max_distance`` apart.

    Connections reported by ``junctions`` may be omitted.
    """
    segment_set = lines.segments
    pairs = join_near(
        segment_set,
        segment_set,
        max_distance,
        "a.objectid < b.objectid",
        skip_joined=True,
    )
    return pairs.groupBy(expr("a.objectid AS src"), expr("b.objectid AS dst")).agg(
        expr("min(a.x1) AS x"), expr("min(a.y1) AS y")
    )


def find_line_overlaps(
    lines: LineSet,
    other_lines: LineSet,
    tolerance: float,
    predicate: str = "true",
    both_ways: bool = True,
) -> DataFrame:
    """Compute the overlap length on each line of every pair that satisfies ``predicate``.

    An overlap counts if both endpoints of the shorter segment are within ``tolerance`` of the line
    through the longer one, and its length exceeds ``tolerance``. Both sets must have the attribute
    ``length_m``. Returns objectid, length_m, stack and shared_m, the same columns prefixed with
    ``other_``, and a location ``x``, ``y``. If ``both_ways`` is false, only the other line is
    measured and shared_m is null.
    """
    a_is_longer = is_collinear(B, A, tolerance)
    join_condition = (
        f"({predicate}) AND ({a_is_longer} OR {is_collinear(A, B, tolerance)})"
    )
    pair_columns = [*_LINE_COLUMNS, *(f"other_{name}" for name in _LINE_COLUMNS)]
    sides = [lines.segments, other_lines.segments]
    if all(side.crowded for side in sides):
        sides = [_key_by_heading(side, tolerance) for side in sides]
    pairs = join_candidates(*sides, tolerance, join_condition)
    segment_columns = ("vertex_no", *COORDINATES)
    pairs = pairs.selectExpr("*", f"{a_is_longer} AS is_longer").selectExpr(
        "is_longer",
        *(f"a.{name}" for name in _LINE_COLUMNS),
        *(f"b.{name} AS other_{name}" for name in _LINE_COLUMNS),
        *(
            f"IF(is_longer, a.{name}, b.{name}) AS long_{name}"
            for name in segment_columns
        ),
        *(
            f"IF(is_longer, b.{name}, a.{name}) AS short_{name}"
            for name in segment_columns
        ),
    )
    # Each window holds one segment's overlaps with one other line, so one shape bounds its size.
    previous_max_high = """
        max(high) OVER (
            PARTITION BY objectid, other_objectid, on_other, segment_no ORDER BY low, high
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        _overlap_intervals(pairs, tolerance)
        .where("true" if both_ways else "on_other")
        .repartition("objectid", "other_objectid")
        .selectExpr(
            "*", f"greatest(high - greatest(low, {previous_max_high}), 0D) AS fresh"
        )
        .groupBy(*pair_columns)
        .agg(
            expr("sum(fresh) FILTER (WHERE NOT on_other) AS shared_m"),
            expr("sum(fresh) FILTER (WHERE on_other) AS other_shared_m"),
            expr("min(short_x1) AS x"),
            expr("min(short_y1) AS y"),
        )
    )


def find_mutual_overlaps(lines: LineSet, tolerance: float) -> DataFrame:
    """Run ``find_line_overlaps`` as a self-join, computing each pair once and emitting both orders.

    A line paired with itself represents the pairs within its group of duplicates.
    """
    is_ordered = "a.objectid < b.objectid OR a.objectid = b.objectid AND b.stack > 1"
    columns = [*_LINE_COLUMNS, "shared_m"]
    other_columns = [f"other_{name}" for name in columns]
    pair, swapped = (
        f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, columns + other_columns))})"
        for values in (columns + other_columns, other_columns + columns)
    )
    both_orders = f"inline(IF(objectid = other_objectid, array({pair}), array({pair}, {swapped})))"
    return find_line_overlaps(lines, lines, tolerance, is_ordered).selectExpr(
        both_orders, "x", "y"
    )


def _key_by_heading(drawn: SegmentSet, tolerance: float) -> SegmentSet:
    """Explode each segment to the heading buckets of all lines it could be collinear with.

    This avoids comparing segments that only cross or diverge from a shared point.
    """
    length = distance(*Segment.of())
    bucket_width = double(math.pi / HEADING_BUCKETS)
    buckets = f"sequence(floor((angle - play) / {bucket_width}), floor((angle + play) / {bucket_width}))"
    bucketed = (
        drawn.rows.where(f"{length} > {double(tolerance)}")
        .selectExpr(
            "*",
            "atan2(y2 - y1, x2 - x1) AS angle",
            f"asin(least({double(2 * tolerance)} / {length}, 1D)) + 1e-9D AS play",
        )
        .selectExpr("*", f"explode({buckets}) AS steps")
        .selectExpr(*drawn.rows.columns, f"pmod(steps, {HEADING_BUCKETS}) AS heading")
    )
    return SegmentSet.measure(bucketed, keys=["heading"])


def _overlap_intervals(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Return one interval (``low``, ``high``), in metres, per segment of each overlapping pair."""
    longer = Segment.of("long_")
    shorter = Segment.of("short_")
    with_lengths = pairs.selectExpr(
        "*", f"{distance(*longer)} AS long_m", f"{distance(*shorter)} AS short_m"
    )
    projected = with_lengths.selectExpr(
        "*",
        f"try_divide({dot_product(longer, shorter.start)}, long_m) AS start_at",
        f"try_divide({dot_product(longer, shorter.end)}, long_m) AS end_at",
    ).selectExpr(
        "*",
        "greatest(least(start_at, end_at), 0D) AS since",
        "least(greatest(start_at, end_at), long_m) AS until",
    )
    shorter_bounds = ", ".join(
        f"({bound} - start_at) / (end_at - start_at) * short_m"
        for bound in ("since", "until")
    )
    intervals = f"""
        array(
            named_struct('on_other', NOT is_longer, 'segment_no', long_vertex_no,
                'low', since, 'high', until),
            named_struct('on_other', is_longer, 'segment_no', short_vertex_no,
                'low', least({shorter_bounds}), 'high', greatest({shorter_bounds})))"""
    return projected.selectExpr(
        "*", f"inline(IF(until - since > {double(tolerance)}, {intervals}, NULL))"
    )


def _find_duplicate_lines(lines: DataFrame, attributes: list[str]) -> DataFrame:
    """Return lines that have exact duplicates, with their group's lowest objectid and size."""
    dedup_key = struct(["shape.path_no", "shape.x", "shape.y", *attributes])
    fingerprints = materialize(
        lines.where(HAS_SEGMENT).selectExpr(
            "objectid", f"unhex(sha2(to_json({dedup_key}), 256)) AS fingerprint"
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("fingerprint")
        .agg(expr("min(objectid) AS original"), expr("count(*) AS stack"))
        .where("stack > 1")
    )
    return materialize(
        lookup_join(fingerprints, duplicate_groups, ["fingerprint"]).drop("fingerprint")
    )
