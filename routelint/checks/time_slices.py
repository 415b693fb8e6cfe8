"""Temporal continuity check: a route's time slices must have no overlaps or gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelint.operators.ordered import OrderedGroups

# Nulls sort first, which is correct for a null from_date; is_open makes a null to_date sort last.
_SORT_KEYS = ("from_date", "is_open", "to_date", "objectid")

# The maximum is the slice with the latest end date, with ties broken by lowest objectid.
_END_SORT_KEY = "struct(is_open, to_date, ~objectid AS inverted_id)"


def find_history_discontinuities(routes: DataFrame) -> DataFrame:
    """Return time slices that do not start at the latest end date of the route's preceding slices.

    ``break_from`` and ``break_to`` bound the overlap or gap, and are null where it is unbounded.
    Rows with a null route_id, or that end before they start, are ignored.
    """
    slices = routes.where(
        "route_id IS NOT NULL AND (from_date > to_date) IS NOT TRUE"
    ).selectExpr(
        "route_id", "from_date", "to_date IS NULL AS is_open", "to_date", "objectid"
    )
    return (
        OrderedGroups.of(slices, ["route_id"], _SORT_KEYS)
        .preceding(previous=("max", _END_SORT_KEY))
        .rows.where(
            "previous IS NOT NULL AND (from_date = previous.to_date) IS NOT TRUE"
        )
        .selectExpr("*", "from_date > previous.to_date AS is_gap")
        .selectExpr(
            "objectid",
            "route_id",
            "~previous.inverted_id AS previous_objectid",
            "IF(is_gap, 'gap', 'overlap') AS break_kind",
            "IF(is_gap, previous.to_date, from_date) AS break_from",
            "IF(is_gap, from_date, least(to_date, previous.to_date)) AS break_to",
        )
    )
