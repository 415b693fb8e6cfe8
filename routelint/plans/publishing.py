"""Jobs that publish route tables for downstream consumers. Tables are replaced atomically."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from routelint.checks import roadways
from routelint.checks.attributes import attribute_violations
from routelint.editing.versions import (
    IS_DELETE,
    apply_edits,
    get_approved_edits,
    get_latest_edits,
)
from routelint.functions.values import is_active_as_of
from routelint.sources.outputs import AppendTable, SnapshotTable, replace_tables
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize, materialize_and_count

log = logging.getLogger(__name__)


def post_edits(tables: Tables, output_dir: str) -> DataFrame:
    """Merge the approved versions' edits into the route snapshot in ``<output_dir>/milepoint``.

    The snapshot is initialized from the base table and tracks each row's latest edit, while
    ``<output_dir>/deletions`` holds tombstones for deleted rows. Posting is therefore idempotent:
    replaying the same edits writes nothing, and a late-arriving edit never overwrites a newer one.
    """
    snapshot = SnapshotTable(tables.spark, f"{output_dir}/milepoint")
    edits = get_latest_edits(
        get_approved_edits(tables["milepoint_edit"], tables["db_version"]), "objectid"
    )
    edits = _merge_tombstones(
        edits, AppendTable(tables.spark, f"{output_dir}/deletions")
    )
    if not snapshot.exists():
        return snapshot.replace(apply_edits(tables["milepoint"], edits))
    routes = snapshot.read()
    stored_edit_ids = routes.selectExpr("objectid", "struct(edit_id) AS stored")
    pending_edits = materialize(
        edits.join(stored_edit_ids, "objectid", "left").where(
            f"IF(stored IS NULL, NOT {IS_DELETE}, coalesce(edit_id > stored.edit_id, true))"
        )
    )
    if pending_edits.isEmpty():
        log.info("all approved edits are already posted")
        return routes
    return snapshot.replace(apply_edits(routes, pending_edits))


def _merge_tombstones(edits: DataFrame, deletions: AppendTable) -> DataFrame:
    """Return the latest edit per row, including existing tombstones, and persist new tombstones.

    Tombstones are written before the snapshot is replaced, so a retry after a failure still
    applies them.
    """
    edits = edits.withColumn("is_recorded", lit(False))
    if deletions.exists():
        tombstones = deletions.read().withColumn("is_recorded", lit(True))
        unrecorded = edits.join(tombstones, ["objectid", "edit_id"], "anti")
        edits = get_latest_edits(
            unrecorded.unionByName(tombstones, allowMissingColumns=True), "objectid"
        )
    is_new_deletion = f"{IS_DELETE} AND NOT is_recorded"
    edits, new_deletion_count = materialize_and_count(edits, is_new_deletion)
    if new_deletion_count:
        deletions.append(
            edits.where(is_new_deletion).select("objectid", "edit_id", "edit_op")
        )
    return edits.drop("is_recorded")


def publish_routes(routes: DataFrame, as_of: datetime, output_dir: str) -> DataFrame:
    """Split the active routes into ``published`` and ``quarantine`` in ``<output_dir>/current``.

    Both tables are replaced in one atomic operation. Returns their routes, each with its
    ``destination`` and the ``rule_ids`` that it violates.
    """
    spark = routes.sparkSession
    routes = routes.where(is_active_as_of(as_of))
    columns = ("objectid", "rule_id")
    violations = materialize(
        attribute_violations(routes, as_of)
        .select(*columns)
        .union(roadways.find_county_order_violations(routes, routes).select(*columns))
        .union(roadways.find_consistency_violations(routes).select(*columns))
        .groupBy("objectid")
        .agg(expr("array_join(sort_array(collect_list(rule_id)), ',') AS rule_ids"))
    )
    valid_df = routes.join(violations, "objectid", "anti")
    invalid_df = routes.join(violations, "objectid")
    published, quarantined = replace_tables(
        spark, output_dir, published=valid_df, quarantine=invalid_df
    )
    return published.selectExpr(
        "*", "'' AS rule_ids", "'published' AS destination"
    ).union(quarantined.selectExpr("*", "'quarantine'"))
