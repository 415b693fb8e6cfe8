"""Sessionize each version's edits into bursts, including arbitrarily late edits.

Spark's session windows either need a watermark, which drops late edits, or rewrite every session
on every batch. Instead, edits are logged and each batch recomputes only the bursts it can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from routelint.functions.values import interval
from routelint.operators.joins import lookup_join
from routelint.operators.ordered import OrderedGroups, label_runs
from routelint.sources.workspace import materialize
from routelint.streaming.runner import StreamRun

BURST_GAP = timedelta(minutes=30)

_VERSION_KEYS = ["version_name"]
_BURST_KEYS = ["version_name", "first_edit"]


def sessionize_edits(edits: DataFrame, pause: timedelta = BURST_GAP) -> DataFrame:
    """Group each version's deduplicated edits into bursts, splitting at gaps over ``pause``."""
    groups = OrderedGroups.of(edits, _VERSION_KEYS, ["edited_date", "edit_id"])
    return (
        label_runs(groups, "edited_date", "edited_date", interval(pause))
        .groupBy("version_name", expr("run_start AS first_edit"))
        .agg(
            expr("max(edited_date) AS last_edit"),
            expr("count(*) AS edit_count"),
            expr("count(DISTINCT objectid) AS feature_count"),
        )
    )


def track_bursts(run: StreamRun, pause: timedelta = BURST_GAP) -> DataFrame:
    """Maintain all bursts, both open and closed, in the ``bursts`` table."""
    edit_log = run.append_table("edit_log")
    bursts = run.upsert_table("bursts", _BURST_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edits = edit_log.append(batch_df, batch_id)
        if batch_id == 0:
            bursts.upsert(sessionize_edits(new_edits, pause), batch_id)
            return
        earliest = new_edits.groupBy(*_VERSION_KEYS).agg(
            expr("min(edited_date) AS since")
        )
        reopened = materialize(
            lookup_join(bursts.read(through=batch_id - 1), earliest, _VERSION_KEYS)
            .where(f"since - last_edit <= {interval(pause)}")
            .select(*_BURST_KEYS)
        )
        cutoffs = (
            earliest.union(reopened)
            .groupBy(*_VERSION_KEYS)
            .agg(expr("min(since) AS since"))
        )
        # Use the earliest cutoff as a literal so that predicate pushdown skips older batches.
        min_cutoff = cutoffs.agg(F.min("since").cast("string")).first()[0]
        recent = edit_log.read().where(
            col("edited_date") >= lit(min_cutoff).cast("timestamp_ntz")
        )
        affected = materialize(
            lookup_join(recent, cutoffs, _VERSION_KEYS).where("edited_date >= since")
        )
        changes = sessionize_edits(affected, pause).join(reopened, _BURST_KEYS, "full")
        bursts.upsert(changes, batch_id, removed="edit_count IS NULL")

    edits = run.source("milepoint_edit")
    edit_timestamps = edits.select("edit_id", "version_name", "objectid", "edited_date")
    run.each_batch(edit_timestamps.dropDuplicates(["edit_id"]), process_batch)
    return bursts.read()
