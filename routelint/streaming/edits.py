"""Streaming queries over the route edit feed. Each returns its output table once it stops."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.checks.attributes import violated_rules_expr
from routelint.config import EDIT_BUFFER_M
from routelint.editing.versions import IS_DELETE, is_active_edit
from routelint.functions.values import is_active_as_of, interval
from routelint.operators.grid import SegmentSet, explode_to_regions, join_near
from routelint.operators.segments import segments
from routelint.sources.workspace import materialize
from routelint.streaming.runner import StreamRun

WATERMARK_DELAY = timedelta(hours=1)

# The network is bucketed by grid cells of this width, so a batch can skip cells it doesn't overlap.
GRID_CELL_M = 4096


def check_edits(run: StreamRun, as_of: datetime) -> DataFrame:
    """Append each edit's attribute violations to ``findings``. Valid edits need no state."""
    findings = (
        run.source("milepoint_edit")
        .where(is_active_edit(as_of))
        .selectExpr("*", f"explode({violated_rules_expr()}) AS rule_id")
        .select("edit_id", "rule_id", "version_name", "objectid", "route_id")
        .dropDuplicates(["edit_id", "rule_id"])
    )
    table = run.append_table("findings")
    run.each_batch(findings, table.append)
    return table.read()


def track_version_state(run: StreamRun) -> DataFrame:
    """Maintain the latest state of each edited route per version in ``route_states``."""
    keys = ("version_name", "objectid")
    state_expr = f"struct(edit_id, {IS_DELETE} AS is_deleted, route_id, direction, to_date, edited_date)"
    states = (
        run.source("milepoint_edit")
        .selectExpr(*keys, "edit_id", f"{state_expr} AS state")
        .dropDuplicates(["edit_id"])
        .groupBy(*keys)
        .agg(expr("max(state) AS state"), expr("count(*) AS edit_count"))
        .selectExpr(*keys, "state.*", "edit_count")
    )
    return run.keep_current(states, "route_states", keys)


def count_daily(
    run: StreamRun, as_of: datetime, late_after: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Maintain daily counts of total, flagged and late edits in ``daily_counts``."""
    daily_counts = (
        run.source("milepoint_edit")
        .selectExpr(
            "edit_id",
            "date(edited_date) AS edit_day",
            f"{is_active_edit(as_of)} AND {violated_rules_expr()} IS NOT NULL AS is_flagged",
            f"received_at - edited_date > {interval(late_after)} AS is_late",
        )
        .dropDuplicates(["edit_id"])
        .groupBy("edit_day")
        .agg(
            expr("count(*) AS edit_count"),
            expr("count_if(is_flagged) AS flagged_edits"),
            expr("count_if(is_late) AS late_edits"),
        )
    )
    return run.keep_current(daily_counts, "daily_counts", ["edit_day"])


def queue_neighbours(
    run: StreamRun, as_of: datetime, radius: float = EDIT_BUFFER_M
) -> DataFrame:
    """Append the active routes within ``radius`` of each edit to ``revalidation_queue``."""
    routes = run.fixed("milepoint").where(is_active_as_of(as_of))
    network = SegmentSet.measure(segments(routes, "objectid", "route_id"))
    network_by_region = run.divided(
        explode_to_regions(network, GRID_CELL_M, radius), ["district"]
    )
    queue = run.append_table("revalidation_queue")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edits = materialize(batch_df, run.spark)
        edit_segments = SegmentSet.measure(
            segments(edits, "edit_id", "version_name", "objectid")
        )
        candidates = network
        if run.is_paced and not edit_segments.tiers:
            null_region = run.spark.sql("SELECT bigint(NULL)")
            regions = (
                explode_to_regions(edit_segments, GRID_CELL_M)
                .select("district")
                .union(null_region)
            )
            candidates = network.subset(
                network_by_region(regions).select(network.rows.columns)
            )
        pairs = join_near(
            edit_segments, candidates, radius, "a.objectid <> b.objectid"
        ).selectExpr(
            "a.edit_id",
            "b.objectid AS neighbour_objectid",
            "a.version_name",
            "b.route_id AS neighbour_route_id",
        )
        queue.append(pairs.distinct(), batch_id)

    edit_shapes = run.source("milepoint_edit").where(f"NOT {IS_DELETE}")
    edit_shapes = edit_shapes.select("edit_id", "version_name", "objectid", "shape")
    run.each_batch(edit_shapes.dropDuplicates(["edit_id"]), process_batch)
    return queue.read()
