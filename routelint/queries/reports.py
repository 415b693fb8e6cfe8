"""Data quality summaries for the route network."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.config import AS_OF, EARLIEST_DATE
from routelint.functions.accounts import normalize_editor
from routelint.plans.validation import Validation, all_findings
from routelint.reports import quality, shapes
from routelint.sources.tables import Tables, read_active, read_table


def violation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    catalogue: str = "main",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count a full validation's findings by table and rule, with subtotals and a grand total."""
    validation = Validation(as_of=as_of, full_network=True, catalogue=catalogue)
    return quality.summarize_findings(all_findings(Tables(spark, data_dir), validation))


def violation_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count attribute findings per rule as of January 1 of each year."""
    years = range(min(EARLIEST_DATE.year + 1, as_of.year), as_of.year + 1)
    return quality.compute_yearly_trend(read_table(spark, data_dir, "milepoint"), years)


def editor_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each editor's active routes with attribute violations and find the most violated rule."""
    routes = read_active(spark, data_dir, "milepoint", as_of).where(
        "edited_by IS NOT NULL"
    )
    return quality.build_editor_scorecard(routes, normalize_editor("edited_by"))


def violation_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_m: float = 1000.0,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find hotspots of digitizing errors on a grid with a cell size of ``cell_m`` metres."""
    return quality.find_hotspots(
        read_active(spark, data_dir, "milepoint", as_of), cell_m
    )


def estimate_violation_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate the fraction of routes that violate each expensive shape and topology rule.

    The sample is sized for an absolute margin of error of ``max_error``.
    """
    return quality.estimate_rates(
        read_table(spark, data_dir, "milepoint"), as_of, max_error
    )


def approx_segment_lengths(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate segment length percentiles per roadway type, for tuning shape check tolerances."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    return shapes.segment_length_percentiles(routes, (1, 5, 25, 50, 75, 95, 99))
