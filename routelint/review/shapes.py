"""Attach feature geometry to findings so that they can be displayed on a map."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.functions.values import is_active_as_of
from routelint.operators.joins import lookup_join, with_join_hint
from routelint.operators.measures import extract_event_shapes
from routelint.operators.sieve import BloomFilter
from routelint.sources.schemas import FEATURE_TABLES
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize
from routelint.tuning import HASHED_ROWS

# SQL expressions that convert each table's geometry to the route shape schema.
_SHAPE_EXPRESSIONS = {
    "milepoint": "shape",
    "centerline": """
        transform(shape, v -> named_struct('path_no', v.path_no,
            'x', v.x, 'y', v.y, 'm', double(NULL), 'seg_type', v.seg_type))""",
    "calibration_point": """
        array(named_struct('path_no', 0,
            'x', x, 'y', y, 'm', measure, 'seg_type', string(NULL)))""",
    "route_event": """
        transform(shape, v -> named_struct('path_no', v.path_no,
            'x', v.x, 'y', v.y, 'm', v.m, 'seg_type', 'line'))""",
}


def with_shapes(findings: DataFrame, tables: Tables, as_of: datetime) -> DataFrame:
    """Add ``shape`` to findings. Event findings must include from_measure and to_measure."""
    source_expr = _source_table_expr(findings)
    counts = dict(findings.groupBy(expr(source_expr)).count().collect())

    def join_shapes(table_name: str) -> DataFrame:
        table_findings = findings.where(f"{source_expr} = '{table_name}'")
        if table_name == "route_event":
            return _with_event_shapes(table_findings, tables, as_of)
        features = (
            tables[table_name]
            .drop("route_id")
            .withColumnRenamed("objectid", "orig_objectid")
        )
        count = counts.get(table_name, 0)
        if count > HASHED_ROWS.get(tables.spark):
            features = BloomFilter.of(table_findings, "orig_objectid").sift(features)
        joined = features.join(with_join_hint(table_findings, count), "orig_objectid")
        return joined.selectExpr(
            *findings.columns, f"{_SHAPE_EXPRESSIONS[table_name]} AS shape"
        )

    return reduce(DataFrame.union, map(join_shapes, sorted(counts or ["milepoint"])))


def _source_table_expr(findings: DataFrame) -> str:
    """Return SQL for each feature's source table. A gap is reported on a layer but references a route."""
    is_built_in = (
        "is_user_written IS NULL" if "is_user_written" in findings.columns else "true"
    )
    return f"""
        CASE
            WHEN origin_table IN {FEATURE_TABLES} THEN origin_table
            WHEN rule_id = 'E4' AND {is_built_in} THEN 'milepoint'
            ELSE 'route_event'
        END"""


def _with_event_shapes(
    findings: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Add the route shape clipped to each event's measures, or in full if they are out of range."""
    routes = BloomFilter.of(findings, "route_id").sift(
        tables["milepoint"].where(is_active_as_of(as_of))
    )
    routes = materialize(routes.select("route_id", "objectid", "shape"))
    event_shapes = materialize(extract_event_shapes(findings, routes, "left"))
    # Join only the fallback rows. The others need no route and would skew the join on a null key.
    needs_fallback = "shape IS NULL AND route_objectid IS NOT NULL"
    route_shapes = routes.selectExpr("objectid AS route_objectid", "shape")
    fallback = lookup_join(
        event_shapes.where(needs_fallback).drop("shape"),
        route_shapes,
        ["route_objectid"],
    )
    return (
        event_shapes.where(f"NOT ({needs_fallback})")
        .selectExpr(*findings.columns, f"{_SHAPE_EXPRESSIONS['route_event']} AS shape")
        .union(fallback.select(*findings.columns, "shape"))
    )
