"""Rule V9: coded attributes must have a value from their domain of allowed codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelint.operators.joins import lookup_join

CODED_COLUMNS = (
    "county",
    "direction",
    "roadway_type",
    "signing",
    "route_suffix",
    "route_qualifier",
    "parkway_flag",
    "roadway_feature",
)


def find_domain_violations(routes: DataFrame, domains: DataFrame) -> DataFrame:
    """Return one row per route and invalid code, skipping nulls and columns with no domain."""
    stack_args = ", ".join(f"'{column}', string({column})" for column in CODED_COLUMNS)
    unpivoted = routes.selectExpr(
        "objectid",
        f"stack({len(CODED_COLUMNS)}, {stack_args}) AS (field_name, found_value)",
        "route_id",
    ).where("found_value IS NOT NULL")
    allowed_codes = domains.selectExpr("field_name", "code AS found_value")
    unmatched = lookup_join(
        unpivoted, allowed_codes, ["field_name", "found_value"], "anti"
    )
    return lookup_join(unmatched, domains.select("field_name"), ["field_name"], "semi")
