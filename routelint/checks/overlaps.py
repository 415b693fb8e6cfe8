"""Rules T1 to T4 and T8: partial and complete overlaps between lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.config import SNAP_M, UNSHARED_M
from routelint.functions.shapes import LENGTH
from routelint.functions.values import double, labels_where
from routelint.operators.graph import connected_components, with_component_sizes
from routelint.operators.grid import SegmentSet
from routelint.operators.lines import LineSet, find_mutual_overlaps, find_line_overlaps
from routelint.operators.segments import segments
from routelint.sources.workspace import materialize

LOCAL_ROAD = "roadway_type = 1"

# Spatial relations between two lines with a coincident section.
CONTAINS = f"other_length_m - other_shared_m <= {double(UNSHARED_M)}"
OVERLAPS = f"length_m - shared_m > {double(UNSHARED_M)} AND NOT {CONTAINS}"

# A self-pair represents all pairs within that line's group of duplicate geometries.
_DIFFERENT_LINES = "a.objectid <> b.objectid OR b.stack > 1"


def find_related_pairs(lines: DataFrame, relation: str) -> DataFrame:
    """Find ordered pairs of distinct lines satisfying ``relation``: ``CONTAINS`` or ``OVERLAPS``."""
    line_set = _build_line_set(lines)
    pairs = find_mutual_overlaps(line_set, SNAP_M).where(relation)
    pairs = line_set.with_copies(line_set.with_copies(pairs), "other_objectid")
    return pairs.where("objectid <> other_objectid")


def find_related_lines(
    targets: DataFrame,
    network: DataFrame,
    drawn: SegmentSet | None = None,
    **relations: str,
) -> DataFrame:
    """Return objectid and ``rule_id`` for targets that satisfy a relation with another line.

    ``relations`` is keyed by rule id. Duplicate geometries are never expanded into all their pairs.
    Pass the network's ``materialize_segments`` output as ``drawn`` to share it with other rules.
    """
    network_set = _build_line_set(network, drawn)
    if targets is network:
        target_set = network_set
        pairs = find_mutual_overlaps(network_set, SNAP_M)
    else:
        target_set = _build_line_set(targets)
        pairs = find_line_overlaps(target_set, network_set, SNAP_M, _DIFFERENT_LINES)
    violations = pairs.selectExpr(
        "objectid", f"explode({labels_where(relations)}) AS rule_id"
    )
    return target_set.with_copies(violations.distinct())


def find_routes_without_centerline(
    routes: DataFrame, centerlines: DataFrame, drawn: SegmentSet | None = None
) -> DataFrame:
    """Rule T8: find routes containing no centerline, reusing their segments from ``drawn`` if set."""
    route_set = _build_line_set(routes, drawn)
    pairs = find_line_overlaps(
        route_set, _build_line_set(centerlines), SNAP_M, both_ways=False
    )
    matched = route_set.with_copies(pairs.where(CONTAINS).select("objectid").distinct())
    return routes.join(matched, "objectid", "anti").select("objectid", "route_id")


def find_overlap_clusters(lines: DataFrame) -> DataFrame:
    """Cluster overlapping lines into the connected components of the overlap graph."""
    line_set = _build_line_set(lines)
    edges = materialize(
        find_mutual_overlaps(line_set, SNAP_M).selectExpr(
            "objectid AS src", "other_objectid AS dst", "other_stack", "x", "y"
        )
    )
    degrees = edges.groupBy(expr("src AS node")).agg(
        expr("sum(other_stack - int(src = dst)) AS partner_count")
    )
    components = connected_components(edges.where("src <= dst")).join(degrees, "node")
    return with_component_sizes(line_set.with_copies(components, "node")).selectExpr(
        "node AS objectid",
        "component AS cluster_id",
        "component_size AS cluster_size",
        "partner_count",
    )


def materialize_segments(lines: DataFrame, *extra_cols: str) -> SegmentSet:
    """Materialize and measure segments for reuse, with the overlap columns and ``extra_cols``."""
    lines_with_length = lines.selectExpr("*", f"{LENGTH} AS length_m")
    line_segments = segments(
        lines_with_length, "objectid", "vertex_no", "length_m", *extra_cols
    )
    return SegmentSet.measure(materialize(line_segments))


def _build_line_set(lines: DataFrame, drawn: SegmentSet | None = None) -> LineSet:
    return LineSet.of(lines, drawn, length_m=LENGTH)
