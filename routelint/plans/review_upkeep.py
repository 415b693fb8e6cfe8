"""Jobs that rewrite the shared review table to ``<output_dir>/review``; the input is unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from routelint.checks.attributes import attribute_violations
from routelint.checks.features import find_feature_violations
from routelint.review import upkeep
from routelint.review.records import NO_SESSION, ReviewTable
from routelint.review.shapes import with_shapes
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize

# Valid roads such as loops and hairpins also violate these rules, so exceptions are common.
SHARED_RULES = ("V1", "V3", "V4", "V5", "V6")


def deduplicate(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the earliest record per finding, and return those records with per-finding counts."""
    deduplicated = materialize(upkeep.get_earliest_records(records))
    review = SnapshotTable(records.sparkSession, f"{output_dir}/review")
    review.replace(deduplicated.select(records.columns))
    return deduplicated


def merge_statuses(tables: Tables, as_of: datetime, output_dir: str) -> DataFrame:
    """Merge the current attribute violations into a copy of the records; return the actions."""
    snapshot = SnapshotTable(tables.spark, f"{output_dir}/review")
    snapshot_exists = snapshot.exists()
    records = snapshot.read() if snapshot_exists else tables["review_record"]
    violations = attribute_violations(tables["milepoint"], as_of)
    actions = materialize(upkeep.compute_merge_actions(records, violations))
    if not (snapshot_exists and actions.where("merge_action <> 'keep'").isEmpty()):
        snapshot.replace(upkeep.apply_merge(records, violations, actions, as_of))
    return actions


def share_exceptions(tables: Tables, as_of: datetime, output_dir: str) -> DataFrame:
    """Write exceptions and shape findings with no matching exception; return all shape findings."""
    records = tables["review_record"]
    violations = find_feature_violations(
        tables["milepoint"], "milepoint", SHARED_RULES, as_of
    )
    findings = materialize(upkeep.with_exceptions(violations, records))
    review = ReviewTable(tables.spark, f"{output_dir}/review", history=records)
    review.add_records(records.where("review_status = 'exception'"))
    findings_to_review = upkeep.to_base_findings(findings.where("presented"))
    review.add_findings(
        with_shapes(findings_to_review, tables, as_of), as_of, "store", NO_SESSION
    )
    return findings
