"""Data quality metrics: violations by rule, year, editor and location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from routelint.checks import geometry, roadways, topology
from routelint.checks.attributes import violated_rules_expr
from routelint.checks.features import find_feature_violations
from routelint.functions.values import (
    is_active_as_of,
    is_active_at,
    double,
    labels_where,
    timestamp_literal,
)
from routelint.operators.segments import vertex_windows
from routelint.sources.small import literal_table

# Samples are sized so the margin of error is at least this many standard errors for any proportion.
STANDARD_ERRORS = 4

ESTIMATED_RULES = ("V3", "V6", "V8", "T6", "T7")


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings and distinct routes per table and rule, with rollup totals labelled 'ALL'."""
    # A zero-weight placeholder row ensures a grand total even when there are no findings.
    schema = "origin_table STRING, rule_id STRING, route_id STRING, weight INT"
    weighted_findings = literal_table(
        findings.sparkSession, [{"weight": 0}], schema
    ).union(findings.selectExpr("origin_table", "rule_id", "route_id", "1"))
    return (
        weighted_findings.rollup("origin_table", "rule_id")
        .agg(
            expr("sum(weight) AS findings"),
            expr("count(DISTINCT route_id) AS routes"),
            expr("grouping(origin_table) = 1 AS is_grand_total"),
        )
        .where("findings > 0 OR is_grand_total")
        .drop("is_grand_total")
        .fillna("ALL")
    )


def compute_yearly_trend(routes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count findings per rule as of January 1 of each year, without a separate scan per year."""
    year_keys = ["as_of_year"]
    year_starts_sql = ", ".join(
        f"({year}, {timestamp_literal(datetime(year, 1, 1))})" for year in years
    )

    def explode_active_years(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"inline(array({year_starts_sql})) AS (as_of_year, moment)"
        )
        return exploded.where(is_active_at("moment"))

    routes_by_year = explode_active_years(routes)
    attribute_violations = explode_active_years(
        routes.selectExpr("*", f"explode({violated_rules_expr()}) AS rule_id")
    )
    order_violations = roadways.summarize_county_order_violations(
        routes_by_year, within=year_keys
    )
    duplicate_directions = roadways.find_duplicate_direction_orders(
        routes_by_year, within=year_keys
    )
    finding_counts = (
        attribute_violations.selectExpr(*year_keys, "rule_id", "1L AS reported")
        .union(order_violations.selectExpr(*year_keys, "rule_id", "reported"))
        .union(duplicate_directions.selectExpr(*year_keys, "'G4'", "routes"))
        .groupBy(*year_keys, "rule_id")
        .agg(expr("sum(reported) AS findings"))
    )
    return finding_counts.join(
        routes_by_year.groupBy(*year_keys).agg(expr("count(*) AS active_routes")),
        year_keys,
    )


def build_editor_scorecard(routes: DataFrame, editor_expr: str) -> DataFrame:
    """Return route and attribute finding counts and the most violated rule by ``editor_expr``."""
    return (
        routes.selectExpr(
            f"{editor_expr} AS editor",
            f"posexplode_outer({violated_rules_expr()}) AS (position, rule_id)",
        )
        .groupBy("editor", "rule_id")
        .agg(
            expr("count_if(position IS NULL) AS clean"),
            expr("count_if(position = 0) AS flagged"),
            expr("count(position) AS hits"),
        )
        .groupBy("editor")
        .agg(
            expr("sum(clean + flagged) AS routes"),
            expr("sum(flagged) AS flagged_routes"),
            expr("sum(hits) AS findings"),
            expr("sum(flagged) / sum(clean + flagged) AS flagged_share"),
            expr("min(struct(-hits, rule_id)).rule_id AS top_rule_id"),
        )
    )


def find_hotspots(routes: DataFrame, cell_size_m: float) -> DataFrame:
    """Count cutbacks, dangles and duplicate vertices per grid cell and its 3x3 neighbourhood."""
    vertex_defects_expr = labels_where(
        {"cutback": geometry.is_cutback(), "duplicate": geometry.is_duplicate_vertex()}
    )
    dangles = topology.dangles(routes, topology.Network.of(routes))
    defects = (
        vertex_windows(routes, "objectid")
        .selectExpr(
            "objectid",
            "vertex.x",
            "vertex.y",
            f"explode({vertex_defects_expr}) AS kind",
        )
        .union(dangles.selectExpr("objectid", "x", "y", "'dangle'"))
    )
    defect_kinds = ("cutback", "dangle", "duplicate")
    cell_keys = [
        expr(f"floor({axis} / {double(cell_size_m)}) AS cell_{axis}") for axis in "xy"
    ]
    cell_counts = defects.groupBy(*cell_keys).agg(
        *(expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in defect_kinds),
        expr("count(DISTINCT objectid) AS routes"),
        expr("count(*) AS spots"),
    )
    per_cell_columns = [*(f"{kind}_count" for kind in defect_kinds), "routes"]
    return (
        cell_counts.selectExpr("*", "explode(array(-1, 0, 1)) AS dx")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS dy")
        .groupBy(
            *(expr(f"try_add(cell_{axis}, d{axis}) AS cell_{axis}") for axis in "xy")
        )
        .agg(
            *(
                expr(f"max(IF(dx = 0 AND dy = 0, {name}, NULL)) AS {name}")
                for name in per_cell_columns
            ),
            expr("sum(spots) AS nearby_spots"),
        )
        .where("routes IS NOT NULL")
    )


def compute_sampling_rate(population_size: int, max_error: float) -> float:
    """Return the finite-population sampling fraction for an absolute error within ``max_error``."""
    uncorrected_sample_size = (STANDARD_ERRORS * 0.5 / max_error) ** 2
    return uncorrected_sample_size / (uncorrected_sample_size + population_size)


def estimate_rates(routes: DataFrame, as_of: datetime, max_error: float) -> DataFrame:
    """Estimate each expensive rule's violation rate from a deterministic sample of active routes.

    Topology checks compare the sampled routes against the full network.
    """
    routes = routes.where(is_active_as_of(as_of))
    population_size = routes.count()
    normalized_hash = pmod(xxhash64("objectid"), 2**40) / 2**40
    sample = routes.where(
        normalized_hash < compute_sampling_rate(population_size, max_error)
    )
    sample_size = sample.count()
    network = topology.Network.of(routes)
    violation_counts = (
        find_feature_violations(sample, "milepoint", ESTIMATED_RULES, as_of)
        .select("objectid", "rule_id")
        .union(
            topology.dangles(sample, network).selectExpr("objectid", "'T6'").distinct()
        )
        .union(topology.orphan_routes(sample, network).selectExpr("objectid", "'T7'"))
        .groupBy("rule_id")
        .count()
    )
    rule_rows = ({"rule_id": rule_id} for rule_id in ESTIMATED_RULES)
    return (
        literal_table(routes.sparkSession, rule_rows, "rule_id STRING")
        .join(violation_counts, "rule_id", "left")
        .selectExpr(
            "rule_id",
            f"{population_size}L AS active_routes",
            f"coalesce(try_divide(count, {sample_size}), 0D) AS estimated_share",
        )
    )
