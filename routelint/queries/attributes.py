"""Queries for route attribute and date violations, within a row or across a roadway's routes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.checks import domains, ranges, roadways, time_slices
from routelint.checks.attributes import (
    IDENTIFIER_RULES,
    ROADWAY_TYPE_RULES,
    attribute_violations,
)
from routelint.config import AS_OF
from routelint.plans.publishing import publish_routes
from routelint.sources.tables import read_active, read_table
from routelint.sources.workspace import resolve_output_folder


def identifier_violations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active routes with a malformed route id, roadway id or county order, or unknown type."""
    routes = read_table(spark, data_dir, "milepoint")
    violations = attribute_violations(routes, as_of, IDENTIFIER_RULES)
    return violations.select("objectid", "rule_id", "route_id")


def roadway_type_violations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active routes with signing, number or other fields invalid for their roadway type."""
    routes = read_table(spark, data_dir, "milepoint")
    violations = attribute_violations(routes, as_of, ROADWAY_TYPE_RULES)
    return violations.select("objectid", "rule_id", "route_id", "roadway_type")


def county_order_violations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active routes with an invalid county order.

    An order is invalid if it has too many routes, skips a number, or is the only one but not 1.
    """
    routes = read_active(spark, data_dir, "milepoint", as_of)
    return roadways.find_county_order_violations(routes, routes)


def inconsistent_attribute_groups(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find (roadway, county order) groups whose active routes differ in roadway attributes."""
    return roadways.find_inconsistent_groups(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def inconsistent_roadways(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find roadways whose active routes differ in roadway attributes, regardless of county."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    return roadways.find_inconsistent_groups(routes, keys=["dot_id"])


def odd_attribute_routes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find routes whose attribute combination is unique within an inconsistent roadway."""
    return roadways.find_attribute_outliers(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def roadway_attribute_drift(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the fields in which active routes differ from the rest of their roadway."""
    return roadways.find_attribute_drift(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def repeated_direction_groups(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find duplicate (roadway, county order, direction) keys among active routes."""
    return roadways.find_duplicate_direction_groups(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def repeated_direction_routes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find all active routes in (roadway, county order) groups with a duplicate direction."""
    return roadways.find_duplicate_direction_routes(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def invalid_direction_pairs(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find carriageways whose direction codes are neither a valid single code nor a valid pair."""
    return roadways.find_invalid_direction_pairs(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coded attribute values outside their allowed domain, across all routes."""
    routes = read_table(spark, data_dir, "milepoint")
    return domains.find_domain_violations(
        routes, read_table(spark, data_dir, "domain_value")
    )


def date_violations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find routes and calibration points with missing, too early, reversed or future dates."""
    points, routes = (
        ranges.date_violations(read_table(spark, data_dir, table), table, as_of)
        for table in ("calibration_point", "milepoint")
    )
    return points.union(routes)


def route_history_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps in a route's time slices, where the route is duplicated or missing."""
    return time_slices.find_history_discontinuities(
        read_table(spark, data_dir, "milepoint")
    )


def publish_clean_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the active routes that pass all attribute and roadway rules; quarantine the rest."""
    folder = resolve_output_folder(spark, output_dir, "publish")
    routes = publish_routes(read_table(spark, data_dir, "milepoint"), as_of, folder)
    return routes.select("objectid", "route_id", "destination", "rule_ids")
