"""Rules A0 to A20: row-level validation of route identifiers and attributes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from routelint.config import MAX_COUNTY_ORDER, ROADWAY_TYPES
from routelint.functions.values import is_active_as_of, is_n_digits, labels_where


class Rule(NamedTuple):
    """A violation title and the SQL predicate that matches violating routes."""

    title: str
    predicate: str


def _rules_for_roadway_types(
    title_prefix: str, type_codes: str, **rules: Rule
) -> dict[str, Rule]:
    return {
        rule_id: Rule(
            f"{title_prefix} {title}", f"roadway_type IN ({type_codes}) AND {predicate}"
        )
        for rule_id, (title, predicate) in rules.items()
    }


IDENTIFIER_RULES = {
    "A0": Rule(
        "Roadway type is unknown",
        f"NOT coalesce(roadway_type IN {ROADWAY_TYPES}, false)",
    ),
    "A1": Rule("Route id is not nine digits", f"NOT {is_n_digits('route_id', 9)}"),
    "A2": Rule("Roadway id is not six digits", f"NOT {is_n_digits('dot_id', 6)}"),
    "A3": Rule(
        "County order is not two digits", f"NOT {is_n_digits('county_order', 2)}"
    ),
    "A4": Rule("County order is zero", "county_order = '00'"),
    "A5": Rule(
        f"County order is above {MAX_COUNTY_ORDER}",
        f"{is_n_digits('county_order', 2)} AND county_order > '{MAX_COUNTY_ORDER:02d}'",
    ),
}

# Empty strings and code 0 are treated as missing, like null. Qualifier 10 means "none".
_SIGNING_RULE = Rule("is signed", "signing <> ''")
_ROUTE_NUMBER_RULE = Rule("has a route number", "route_number <> ''")
_ROUTE_SUFFIX_RULE = Rule("has a route suffix", "route_suffix <> ''")
_ROUTE_QUALIFIER_RULE = Rule("lacks the qualifier 'none'", "NOT route_qualifier <=> 10")
_PARKWAY_FLAG_RULE = Rule("is flagged as a parkway", "parkway_flag = 'T'")
_ROADWAY_FEATURE_RULE = Rule("has a roadway feature", "roadway_feature <> 0")

ROADWAY_TYPE_RULES = {
    **_rules_for_roadway_types(
        "Local road or ramp",
        "1, 2",
        A6=_SIGNING_RULE,
        A7=_ROUTE_NUMBER_RULE,
        A8=_ROUTE_SUFFIX_RULE,
        A9=_ROUTE_QUALIFIER_RULE,
        A10=_PARKWAY_FLAG_RULE,
        A11=_ROADWAY_FEATURE_RULE,
    ),
    **_rules_for_roadway_types(
        "Numbered route",
        "3",
        A12=Rule("lacks its number", "coalesce(route_number, '') = ''"),
        A13=_ROADWAY_FEATURE_RULE,
        A14=Rule(
            "is unsigned but not in the 900s",
            f"coalesce(signing, '') = '' AND NOT ({is_n_digits('route_number', 3)}"
            " AND startswith(route_number, '9'))",
        ),
    ),
    **_rules_for_roadway_types(
        "Non-mainline road",
        "5",
        A15=_SIGNING_RULE,
        A16=_ROUTE_NUMBER_RULE,
        A17=_ROUTE_SUFFIX_RULE,
        A18=_ROUTE_QUALIFIER_RULE,
        A19=_PARKWAY_FLAG_RULE,
        A20=Rule("lacks a roadway feature", "coalesce(roadway_feature, 0) = 0"),
    ),
}

ATTRIBUTE_RULES = {**IDENTIFIER_RULES, **ROADWAY_TYPE_RULES}


def violated_rules_expr(rules: Mapping[str, Rule] = ATTRIBUTE_RULES) -> str:
    """Build a SQL expression for a row's array of violated rule ids, or null if there are none."""
    return labels_where({rule_id: rule.predicate for rule_id, rule in rules.items()})


def with_violated_rules(df: DataFrame, condition: str, output_col: str) -> DataFrame:
    """Add an array column of violated rule ids, empty if there are none or ``condition`` is false."""
    # Use a generator so the rules are compiled once instead of inlined into each downstream filter.
    evaluated = df.selectExpr("*", f"explode(array({violated_rules_expr()})) AS broken")
    violations_expr = f"IF({condition} AND broken IS NOT NULL, broken, array())"
    return evaluated.selectExpr(*df.columns, f"{violations_expr} AS {output_col}")


def attribute_violations(
    routes: DataFrame, as_of: datetime, rules: Mapping[str, Rule] = ATTRIBUTE_RULES
) -> DataFrame:
    """Return one row per active route and violated rule, with ``rule_id`` added, in a single pass."""
    return routes.where(is_active_as_of(as_of)).selectExpr(
        "*", f"explode({violated_rules_expr(rules)}) AS rule_id"
    )
