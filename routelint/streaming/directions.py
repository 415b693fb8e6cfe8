"""Incrementally maintain the duplicate direction groups as approved edits arrive."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from routelint.checks.roadways import find_duplicate_direction_groups
from routelint.editing.versions import (
    get_approved_edits,
    is_active_edit,
    get_latest_edits,
)
from routelint.functions.values import is_active_as_of
from routelint.operators.joins import lookup_join
from routelint.sources.workspace import materialize
from routelint.streaming.runner import StreamRun

_GROUP_KEYS = ("dot_id", "county_order", "direction")
_MEMBER_COLUMNS = ("objectid", *_GROUP_KEYS)


def track_repeated_directions(run: StreamRun, as_of: datetime) -> DataFrame:
    """Maintain the groups of active routes with a duplicate direction in ``repeated_directions``.

    An edit can remove a route from a group, which a streaming count cannot retract. The stream
    therefore tracks each route's latest edit, and each batch recounts the groups that its routes
    moved into or out of.
    """
    base = run.fixed("milepoint").where(is_active_as_of(as_of)).select(*_MEMBER_COLUMNS)
    edited_routes = run.upsert_table("edited_routes", ["objectid"])
    groups = run.upsert_table("repeated_directions", _GROUP_KEYS)
    base_by_id = run.divided(base, ["objectid"])
    base_by_group = run.divided(base, _GROUP_KEYS)

    def get_members_as_of(batch_id: int, base_routes: DataFrame) -> DataFrame:
        latest = edited_routes.read(through=batch_id)
        unedited = base_routes.join(latest.select("objectid"), "objectid", "anti")
        return unedited.union(latest.where("is_live").select(*_MEMBER_COLUMNS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_ids = edited_routes.upsert(batch_df, batch_id)
        if batch_id == 0:
            groups.upsert(
                find_duplicate_direction_groups(get_members_as_of(batch_id, base)),
                batch_id,
            )
            return
        snapshots = (
            edited_routes.read(commit).select(*_MEMBER_COLUMNS)
            for commit in (batch_id - 1, batch_id)
        )
        memberships = reduce(DataFrame.union, snapshots, base_by_id(changed_ids))
        affected_keys = materialize(
            memberships.join(changed_ids, "objectid", "semi")
            .select(*_GROUP_KEYS)
            .distinct()
        )
        members = get_members_as_of(batch_id, base_by_group(affected_keys))
        affected_members = lookup_join(
            members, affected_keys, _GROUP_KEYS, "semi", match_nulls=True
        )
        duplicate_groups = find_duplicate_direction_groups(affected_members)
        changes = lookup_join(
            affected_keys, duplicate_groups, _GROUP_KEYS, "left", match_nulls=True
        )
        groups.upsert(changes, batch_id, removed="route_count IS NULL")

    edits = run.source("milepoint_edit").selectExpr(
        "edit_id",
        "version_name",
        *_MEMBER_COLUMNS,
        f"{is_active_edit(as_of)} AS is_live",
    )
    approved = get_approved_edits(edits, run.fixed("db_version")).drop("version_name")
    run.each_batch(get_latest_edits(approved, "objectid"), process_batch)
    return groups.read()
