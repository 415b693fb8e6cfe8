"""Graph operations where lines are nodes and edges connect lines within a distance tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelint.functions.shapes import HAS_SEGMENT
from routelint.operators.graph import (
    connected_components,
    nearest_sources,
    with_component_sizes,
)
from routelint.operators.lines import LineSet, junctions, find_proximity_links


def line_components(lines: DataFrame, tolerance: float) -> DataFrame:
    """Label each line that has a segment with its ``component`` (lowest objectid) and its size."""
    line_set = LineSet.of(lines)
    junction_edges = junctions(line_set.segments).select(
        "first_objectid", "objectid", "x", "y"
    )
    labels = connected_components(
        find_proximity_links(line_set, tolerance).union(junction_edges)
    )
    labels = labels.withColumnRenamed("node", "objectid")
    deduplicated_lines = lines.where(HAS_SEGMENT).join(
        line_set.copies.selectExpr("copy AS objectid"), "objectid", "anti"
    )
    labelled = deduplicated_lines.join(labels, "objectid", "left").selectExpr(
        "objectid", "coalesce(component, objectid) AS component"
    )
    return with_component_sizes(line_set.with_copies(labelled))


def hops_to_sources(lines: DataFrame, is_source: str, tolerance: float) -> DataFrame:
    """Return each reachable line's nearest source and ``hops``, breaking ties by lowest objectid."""
    is_source = f"coalesce({is_source}, false)"
    line_set = LineSet.of(lines, is_source=is_source)
    # Model a junction as a node half a hop from each of its lines to avoid pairwise edges.
    junction_edges = junctions(line_set.segments).selectExpr(
        "string(objectid)",
        "concat_ws(' ', string(x + 0D), string(y + 0D))",
        "1",
        "x",
        "y",
    )
    proximity_edges = find_proximity_links(line_set, tolerance).selectExpr(
        "string(src) AS src", "string(dst) AS dst", "2 AS weight", "x", "y"
    )
    sources = lines.where(is_source).selectExpr(
        "string(objectid) AS node", "objectid AS source"
    )
    reachable_lines = (
        nearest_sources(proximity_edges.union(junction_edges), sources)
        .selectExpr(
            "try_cast(node AS BIGINT) AS objectid",
            "int(distance / 2) AS hops",
            "source AS source_objectid",
        )
        .where("objectid IS NOT NULL AND hops > 0")
    )
    return line_set.with_copies(reachable_lines).union(
        sources.selectExpr("source", "0", "source")
    )
