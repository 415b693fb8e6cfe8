"""Consistency rules across the routes of a roadway: county orders, attributes and directions.

A placeholder such as dot_id '000000' can cover much of the network. To handle this skew, every rule
aggregates to one row per group, evaluates the groups, and joins the result back to the routes. All
functions expect routes already filtered to those active at the as-of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.config import ROADWAY_ATTRIBUTES
from routelint.functions.values import labels_where, struct
from routelint.operators.joins import lookup_join
from routelint.sources.workspace import materialize

ROADWAY_RULE_TITLES = {
    "C3": "County order holds more than two routes",
    "C4": "Roadway's only county order is not 1",
    "C5": "County order skips a number",
    "G2": "Attributes stand alone among the inconsistent roadways",
    "G4": "Direction is repeated within a county order",
}

_ORDER_NO = (
    r"try_cast(regexp_extract(county_order, r'\A\s*([+-]?[0-9]{1,9})\s*\z') AS INT)"
)

# Attributes are compared as one concatenated string, so null equals '' and '12' + 'A' equals '12A'.
_SIGNATURE = (
    f"concat_ws('', {', '.join(f'string({name})' for name in ROADWAY_ATTRIBUTES)})"
)

_CARRIAGEWAY_KEYS = ("dot_id", "county_order")


def summarize_county_order_violations(
    routes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per roadway, county order and violated rule, evaluated per ``within`` group.

    ``reported`` is the number of flagged routes. When a road's two paired directions violate C4 or
    C5, only the route identified by ``only_objectid`` is flagged.
    """
    roadway_keys = [*within, "dot_id"]
    # Also emit each route under the next order number, so gaps can be detected without a sort.
    exploded = _with_order_no(routes).selectExpr("*", "explode(array(0, 1)) AS ahead")
    has_direction = {
        code: f"bool_or(ahead = 0 AND direction <=> '{code}')" for code in "0123"
    }
    candidate_orders = (
        exploded.groupBy(*roadway_keys, expr("order_no + ahead AS order_no"))
        .agg(
            expr("count_if(ahead = 0) AS routes"),
            expr("bool_or(ahead = 1) AS follows_on"),
            expr("min(IF(ahead = 0, objectid, NULL)) AS first_objectid"),
            expr(
                f"IF({has_direction['1']}, {has_direction['2']}, {has_direction['0']} AND {has_direction['3']}) AS is_paired"
            ),
        )
        .where("routes > 2 OR routes > 0 AND NOT follows_on")
    )
    order_bounds = (
        _with_order_no(routes)
        .groupBy(*roadway_keys)
        .agg(expr("min(order_no) AS lowest"), expr("max(order_no) AS highest"))
    )
    rules = {
        "C3": "routes > 2",
        "C4": "lowest = highest AND order_no <> 1",
        "C5": "order_no > lowest AND NOT follows_on",
    }
    violations = lookup_join(
        candidate_orders, order_bounds, roadway_keys, match_nulls=True
    ).selectExpr("*", f"explode({labels_where(rules)}) AS rule_id")
    report_once = "is_paired AND rule_id <> 'C3'"
    return violations.selectExpr(
        *roadway_keys,
        "order_no",
        "rule_id",
        f"IF({report_once}, first_objectid, NULL) AS only_objectid",
        f"IF({report_once}, 1, routes) AS reported",
    )


def find_county_order_violations(targets: DataFrame, routes: DataFrame) -> DataFrame:
    """Rules C3 to C5: check that county orders have at most two routes and are consecutive from 1.

    Roadways are evaluated using all ``routes``, but only ``targets`` are reported.
    """
    join_keys = ["dot_id", "order_no"]
    return (
        lookup_join(
            _with_order_no(targets),
            summarize_county_order_violations(routes),
            join_keys,
            match_nulls=True,
        )
        .where("only_objectid IS NULL OR only_objectid = objectid")
        .selectExpr("objectid", "rule_id", "route_id", *join_keys)
    )


def find_inconsistent_groups(
    routes: DataFrame, keys: Sequence[str] = _CARRIAGEWAY_KEYS, by_column: bool = False
) -> DataFrame:
    """Find groups whose routes have conflicting roadway attributes.

    Attributes are compared as one concatenated string, or individually if ``by_column`` is set.
    """
    signature = struct(ROADWAY_ATTRIBUTES) if by_column else _SIGNATURE
    return (
        routes.groupBy(*keys, expr(f"{signature} AS signature"))
        .count()
        .groupBy(*keys)
        .agg(expr("count(*) AS signature_count"), expr("sum(count) AS route_count"))
        .where("signature_count > 1")
    )


def find_attribute_outliers(routes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rule G2: find routes whose attribute combination is unique across all inconsistent roadways.

    With ``within=["dot_id"]``, routes are compared only within their own roadway.
    """
    candidates = lookup_join(
        routes, find_inconsistent_groups(routes).select("dot_id"), ["dot_id"], "semi"
    )
    output_cols = ("objectid", "route_id", *_CARRIAGEWAY_KEYS)
    return (
        candidates.groupBy(*within, *ROADWAY_ATTRIBUTES)
        .agg(expr("count(*) AS routes"), expr(f"min({struct(output_cols)}) AS route"))
        .where("routes = 1")
        .select("route.*")
    )


def find_attribute_drift(routes: DataFrame) -> DataFrame:
    """Return one row per route and attribute differing from its roadway's most common combination."""
    most_common = (
        routes.groupBy("dot_id", *ROADWAY_ATTRIBUTES)
        .agg(expr("-count(*) AS rarity"), expr("min(objectid) AS first_objectid"))
        .groupBy("dot_id")
        .agg(
            expr(
                f"min({struct(['rarity', 'first_objectid', *ROADWAY_ATTRIBUTES])}) AS usual"
            ),
            expr("count(*) AS combinations"),
        )
        .where("combinations > 1")
    )
    stack_args = ", ".join(
        f"'{attr}', string({attr}), string(usual.{attr})" for attr in ROADWAY_ATTRIBUTES
    )
    unpivot_expr = f"stack({len(ROADWAY_ATTRIBUTES)}, {stack_args})"
    return (
        lookup_join(routes, most_common, ["dot_id"])
        .selectExpr(
            "objectid",
            "dot_id",
            f"{unpivot_expr} AS (field_name, found_value, usual_value)",
        )
        .where("NOT found_value <=> usual_value")
        .select("objectid", "field_name", "dot_id", "found_value", "usual_value")
    )


def find_duplicate_direction_groups(routes: DataFrame) -> DataFrame:
    """Find duplicate (dot_id, county_order, direction) keys, including keys with nulls."""
    return (
        routes.groupBy(*_CARRIAGEWAY_KEYS, "direction")
        .agg(expr("count(*) AS route_count"), expr("min(objectid) AS first_objectid"))
        .where("route_count > 1")
    )


def find_duplicate_direction_orders(
    routes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Find county orders with a duplicate direction, with their route count in column ``routes``."""
    return (
        _count_by_direction(routes, within)
        .groupBy(*within, *_CARRIAGEWAY_KEYS)
        .agg(expr("sum(count) AS routes"), expr("max(count) AS most"))
        .where("most > 1")
        .drop("most")
    )


def find_duplicate_direction_routes(routes: DataFrame) -> DataFrame:
    """Rule G4: find all routes in county orders that have a duplicate direction."""
    join_keys = [*_CARRIAGEWAY_KEYS, "direction"]
    flagged_routes = lookup_join(
        routes, find_duplicate_direction_orders(routes), _CARRIAGEWAY_KEYS, "semi"
    )
    duplicate_counts = _count_by_direction(routes).where("count > 1")
    return lookup_join(
        flagged_routes, duplicate_counts, join_keys, "left", match_nulls=True
    ).selectExpr(
        "objectid", "route_id", *join_keys, "coalesce(count, 1) AS same_direction_count"
    )


def find_consistency_violations(routes: DataFrame) -> DataFrame:
    """Return G2 and G4 violations as (objectid, rule_id, route_id) rows."""
    routes = _find_candidate_roadways(routes)
    direction_violations = lookup_join(
        routes, find_duplicate_direction_orders(routes), _CARRIAGEWAY_KEYS, "semi"
    )
    return (
        find_attribute_outliers(routes)
        .selectExpr("objectid", "'G2' AS rule_id", "route_id")
        .union(direction_violations.selectExpr("objectid", "'G4'", "route_id"))
    )


def find_invalid_direction_pairs(routes: DataFrame) -> DataFrame:
    """Find routes with invalid directions in county orders of one or two routes.

    A single route must have direction '0'. A pair must have '0' and '3', or '1' and '2'.
    """
    route_struct = struct(["objectid", "route_id", "direction"])
    groups = (
        _drop_null_carriageway_keys(routes)
        .groupBy(*_CARRIAGEWAY_KEYS)
        .agg(
            expr("count(*) AS routes"),
            expr(
                f"array_distinct(array(min({route_struct}), max({route_struct}))) AS sides"
            ),
        )
    )
    allowed_directions = "array('0'), array('0', '3'), array('1', '2')"
    return (
        groups.where(
            f"routes <= 2 AND sort_array(sides.direction) NOT IN ({allowed_directions})"
        )
        .selectExpr("*", "posexplode(sides) AS (position, side)")
        .selectExpr(
            "side.objectid",
            "side.route_id",
            *_CARRIAGEWAY_KEYS,
            "side.direction",
            "get(sides, 1 - position).objectid AS partner_objectid",
        )
    )


def materialize_roadway_routes(targets: DataFrame, routes: DataFrame) -> DataFrame:
    """Materialize routes sharing a dot_id with ``targets``, keeping only the columns rules need."""
    columns = (
        "objectid",
        "route_id",
        *_CARRIAGEWAY_KEYS,
        "direction",
        *ROADWAY_ATTRIBUTES,
    )
    dot_ids = targets.select("dot_id").distinct()
    related = lookup_join(routes, dot_ids, ["dot_id"], "semi", match_nulls=True)
    return materialize(related.select(*columns))


def _find_candidate_roadways(routes: DataFrame) -> DataFrame:
    """Prefilter to the few roadways that may violate G2 or G4, using one aggregation over hashes."""
    approx_direction_count = "bit_count(bit_or(shiftleft(1L, hash(direction))))"
    signature_hash = f"xxhash64({_SIGNATURE})"
    is_candidate = expr(
        f"count(*) > {approx_direction_count} OR min({signature_hash}) < max({signature_hash}) AS is_doubtful"
    )
    groups = (
        routes.where("dot_id IS NOT NULL").groupBy(*_CARRIAGEWAY_KEYS).agg(is_candidate)
    )
    return materialize_roadway_routes(groups.where("is_doubtful"), routes)


def _with_order_no(routes: DataFrame) -> DataFrame:
    return routes.selectExpr("*", f"{_ORDER_NO} AS order_no").where(
        "order_no IS NOT NULL"
    )


def _drop_null_carriageway_keys(routes: DataFrame) -> DataFrame:
    return routes.where("dot_id IS NOT NULL AND county_order IS NOT NULL")


def _count_by_direction(routes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return (
        _drop_null_carriageway_keys(routes)
        .groupBy(*within, *_CARRIAGEWAY_KEYS, "direction")
        .count()
    )
