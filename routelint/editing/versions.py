"""Edit versions: a change feed applied on top of the base routes.

Each edit holds the feature's full state after the change, and the highest ``edit_id`` takes
precedence. Results are therefore unaffected by duplicate deliveries or row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from routelint.checks.attributes import with_violated_rules
from routelint.config import ROADWAY_ATTRIBUTES
from routelint.functions.values import is_active_as_of, struct
from routelint.operators.graph import walk_to_roots
from routelint.operators.joins import lookup_join, materialize_with_join_hint
from routelint.sources.workspace import materialize, materialize_and_count
from routelint.tuning import HASHED_ROWS

IS_DELETE = "edit_op = 'delete'"

# Fields compared to detect version conflicts. Shapes are compared field by field, so that a null
# vertex equals one whose fields are all null.
_CONTENT = struct(
    [
        *(
            "route_id",
            "dot_id",
            "county_order",
            "county",
            "direction",
            *ROADWAY_ATTRIBUTES,
        ),
        *("from_date", "to_date"),
        *(f"shape.{field}" for field in ("path_no", "x", "y", "m", "seg_type")),
    ]
)


def is_active_edit(as_of: datetime) -> str:
    """Return a SQL predicate for non-delete edits whose route is active at ``as_of``."""
    return f"(NOT {IS_DELETE} AND {is_active_as_of(as_of)})"


def get_latest_edits(edits: DataFrame, *keys: str) -> DataFrame:
    """Return the latest edit per key. Uses an aggregation, so it also works on streams."""
    value_cols = [column for column in edits.columns if column not in keys]
    latest_edits = edits.groupBy(*keys).agg(
        expr(f"max_by({struct(value_cols)}, edit_id) AS edit")
    )
    return latest_edits.selectExpr(*keys, "edit.*")


def apply_edits(routes: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply one upsert or delete per feature. ``edit_id`` identifies each row's latest edit."""
    if "edit_id" not in routes.columns:
        routes = routes.selectExpr("*", "bigint(NULL) AS edit_id")
    unchanged_routes = routes.join(
        materialize_with_join_hint(latest_edits.select("objectid")), "objectid", "anti"
    )
    return unchanged_routes.unionByName(
        latest_edits.where(f"NOT {IS_DELETE}").select(*routes.columns)
    )


def get_version_routes(
    routes: DataFrame, edits: DataFrame, version_name: str, read_often: bool = False
) -> DataFrame:
    """Return the routes with one version's edits applied.

    The result is materialized only if ``read_often`` is set and each read would shuffle the base.
    """
    version_edits = edits.where(col("version_name") == version_name)
    latest_edits, edit_count = materialize_and_count(
        get_latest_edits(version_edits, "objectid")
    )
    version_routes = apply_edits(routes, latest_edits)
    return (
        materialize(version_routes)
        if read_often and edit_count > HASHED_ROWS.get(version_edits.sparkSession)
        else version_routes
    )


def get_approved_edits(edits: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the edits from versions approved for posting."""
    approved_versions = versions.where("approved").select("version_name")
    return lookup_join(edits, approved_versions, ["version_name"], "semi")


def find_conflicts(edits: DataFrame) -> DataFrame:
    """Return the features whose final state differs between the versions that edited them."""
    multi_version_ids = (
        edits.groupBy("objectid")
        .agg(expr("min(version_name) < max(version_name) AS is_contested"))
        .where("is_contested")
    )
    states = lookup_join(edits, multi_version_ids, ["objectid"], "semi").selectExpr(
        "objectid",
        "version_name",
        "edit_id",
        f"IF({IS_DELETE}, NULL, {_CONTENT}) AS state",
    )
    return (
        get_latest_edits(states, "objectid", "version_name")
        .groupBy("objectid", "state")
        .agg(
            expr("count(*) AS versions"),
            expr("max(struct(edit_id, version_name)) AS last"),
        )
        .groupBy("objectid")
        .agg(
            expr("sum(versions) AS version_count"),
            expr("count(*) AS state_count"),
            expr("IF(bool_or(state IS NULL), 'delete', 'update') AS conflict_kind"),
            expr("max(last).version_name AS latest_version"),
        )
        .where("state_count > 1")
    )


def diff_violations(routes: DataFrame, edits: DataFrame, as_of: datetime) -> DataFrame:
    """Return the attribute violations that each version introduces or resolves.

    Rows are projected down to their keys and violated rules before the shuffle.
    """
    base_violations = with_violated_rules(
        routes, is_active_as_of(as_of), "before"
    ).select("objectid", "before")
    checked_edits = with_violated_rules(edits, is_active_edit(as_of), "after")
    keys = ("objectid", "version_name")
    version_violations = get_latest_edits(
        checked_edits.select(*keys, "edit_id", "after"), *keys
    )
    outcomes_expr = """
        stack(2,
            'introduced', array_except(after, coalesce(before, array())),
            'resolved', array_except(before, after)) AS (outcome, rule_ids)"""
    return (
        lookup_join(
            version_violations,
            base_violations.where("size(before) > 0"),
            ["objectid"],
            "left",
        )
        .selectExpr("*", outcomes_expr)
        .withColumn("rule_id", explode("rule_ids"))
        .select("version_name", "objectid", "rule_id", "outcome", "edit_id")
    )


def get_version_lineage(versions: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each version's root, depth and total pending edits along the path to the root."""
    edit_counts = edits.groupBy("version_name").agg(
        expr("count(DISTINCT edit_id) AS edits")
    )
    nodes = versions.join(edit_counts, "version_name", "left").selectExpr(
        "version_name AS node", "parent_name AS parent", "coalesce(edits, 0) AS weight"
    )
    return walk_to_roots(nodes).selectExpr(
        "node AS version_name",
        "ending AS lineage_state",
        "IF(ending = 'cyclic', NULL, top) AS root_name",
        "int(IF(ending = 'cyclic', NULL, depth)) AS depth",
        "IF(ending = 'cyclic', NULL, weight) AS pending_edits",
    )
