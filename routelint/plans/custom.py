"""Run user-defined catalogue checks: SQL predicates and geometry thresholds.

Checks on the same table share scans. A failed cast or a division by zero only makes the predicate
null for that row. A check that cannot run at all is reported with the reason and doesn't stop the
other checks.
"""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, expr, when

from routelint.checks.geometry import is_cutback, is_duplicate_vertex, is_short
from routelint.config import BASE_VERSION
from routelint.errors import RoutelintError
from routelint.functions.shapes import VERTEX_COUNT
from routelint.functions.values import double
from routelint.operators.segments import vertex_windows
from routelint.review.records import NO_SESSION, ReviewTable
from routelint.session import rebind_to_session, run_concurrently, clone_session
from routelint.sources.outputs import SnapshotTable
from routelint.sources.schemas import FEATURE_TABLES
from routelint.sources.small import empty_table, literal_table
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize

log = logging.getLogger(__name__)

# Map each check kind to a function that builds its shape or vertex predicate from a threshold.
SHAPE_LIMITS = {
    "max_vertices": lambda limit: f"{VERTEX_COUNT} > greatest({double(limit)}, 0)",
    "min_length": is_short,
}
VERTEX_LIMITS = {"min_spacing": is_duplicate_vertex, "min_angle": is_cutback}

# Override the session config so invalid values become null and timestamps have no time zone.
_WHERE_CLAUSE_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.sizeOfNull": "false",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.caseSensitive": "false",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.variable.substitute": "false",
}

# More predicates in one scan would make its generated code too large.
CHECKS_PER_SCAN = 200

_TEXT_OR_QUOTED_NAME = re.compile(r"""'(?:[^'\\]|\\.)*'|--.*|"([^"`]*)["]""")

# A match anywhere in the exception chain indicates an expression error, not a cluster or file
# failure: the SQLSTATE classes for data, syntax and user-raised errors, or their Java equivalents.
_EXPRESSION_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (22|42|0A|P0)|(IllegalArgument|PatternSyntax|NumberFormat|DateTime\w*|Arithmetic"
    r"|Format\w+)Exception"
)
_IO_ERROR_PATTERN = re.compile(
    "IOException|FileNotFoundException|FAILED_READ_FILE|FetchFailed"
)

CHECK_SCHEMA = """
    check_id BIGINT, rule_id STRING, origin_table STRING, check_title STRING, severity INT"""
_FLAG_SCHEMA = """
    check_id BIGINT, objectid BIGINT, route_id STRING, from_measure DOUBLE, to_measure DOUBLE"""


class UnusableCheckError(RoutelintError):
    """Raised when a check cannot be run. The message gives the reason."""


def evaluate(tables: Tables, checks: Sequence[Row]) -> tuple[DataFrame, dict[Row, str]]:
    """Return one row per check and flagged feature, and the error for each unusable check."""
    spark = tables.spark
    errors = {}
    checks_by_scan = defaultdict(list)
    non_ansi_spark = clone_session(spark, _WHERE_CLAUSE_CONF)
    for check in checks:
        table = (
            check.origin_table
            if check.origin_table in FEATURE_TABLES
            else "route_event"
        )
        checks_by_scan[table, check.check_kind in VERTEX_LIMITS].append(check)

    def scan_table(table: str, per_vertex: bool) -> list[DataFrame]:
        df = rebind_to_session(non_ansi_spark, tables[table])
        if per_vertex and "shape" in df.columns:
            df = vertex_windows(df, *_id_columns(df))
        flags, sample_df = [], df.limit(1)
        for batch in batched(checks_by_scan[table, per_vertex], CHECKS_PER_SCAN):
            # Most errors occur on any row, so isolate failing checks cheaply on a one-row sample.
            list(
                _run_isolating_failures(
                    lambda subset: _flag_rows(sample_df, subset).collect(),
                    batch,
                    errors,
                )
            )
            usable_checks = [check for check in batch if check not in errors]
            flags += _run_isolating_failures(
                lambda subset: materialize(_flag_rows(df, subset), spark),
                usable_checks,
                errors,
            )
        return flags

    scan_results = chain.from_iterable(
        run_concurrently(spark, [partial(scan_table, *key) for key in checks_by_scan])
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    flags = reduce(union, scan_results, empty_table(spark, _FLAG_SCHEMA))
    for check, reason in errors.items():
        log.warning(
            "check %d (%s) is unusable: %s", check.check_id, check.rule_id, reason
        )
    check_metadata = literal_table(spark, map(Row.asDict, checks), CHECK_SCHEMA)
    return (
        flags.withColumnRenamed("objectid", "orig_objectid").join(
            check_metadata, "check_id"
        ),
        errors,
    )


def run_custom_checks(
    tables: Tables, checks: Sequence[Row], as_of: datetime, output_dir: str
) -> DataFrame:
    """Evaluate checks on full tables, and write ``review`` and ``unusable_checks``."""
    findings, errors = evaluate(tables, checks)
    report_unusable(tables, errors, output_dir)
    review = ReviewTable(tables.spark, f"{output_dir}/review")
    review.add_findings(_deduplicate_by_rule(findings), as_of, sessionid=NO_SESSION)
    return findings


def report_unusable(tables: Tables, errors: dict[Row, str], output_dir: str) -> None:
    """Write the unusable checks, each with its reason, to ``<output_dir>/unusable_checks``."""
    rows = ({**check.asDict(), "reason": reason} for check, reason in errors.items())
    report = literal_table(tables.spark, rows, f"{CHECK_SCHEMA}, reason STRING")
    SnapshotTable(tables.spark, f"{output_dir}/unusable_checks").replace(report)


def _run_isolating_failures[T](
    run: Callable[[Sequence[Row]], T], checks: Sequence[Row], errors: dict[Row, str]
) -> Iterator[T]:
    """Run a batch of checks, bisecting on check errors and recording failures in ``errors``."""
    if not checks:
        return
    try:
        result = run(checks)
    except (UnusableCheckError, PySparkException, Py4JJavaError) as error:
        if not (reason := _get_check_error_reason(error)):
            raise
        if len(checks) == 1:
            errors[checks[0]] = reason
            return
        for half in (checks[: len(checks) // 2], checks[len(checks) // 2 :]):
            yield from _run_isolating_failures(run, half, errors)
    else:
        yield result


def _get_check_error_reason(error: Exception) -> str | None:
    """Return the failure reason if a check caused the error, otherwise None."""
    if isinstance(error, UnusableCheckError):
        return str(error)
    message = f"{type(error).__name__}: {str(error).strip()}"
    if _IO_ERROR_PATTERN.search(message):
        return None
    return next(
        (
            line
            for line in message.splitlines()
            if _EXPRESSION_ERROR_PATTERN.search(line)
        ),
        None,
    )


def _flag_rows(df: DataFrame, checks: Sequence[Row]) -> DataFrame:
    check_exprs = [when(_predicate(check, df), check.check_id) for check in checks]
    flagged = df.select(
        explode(array(*check_exprs)).alias("check_id"), *_id_columns(df)
    )
    flagged = flagged.where("check_id IS NOT NULL")
    return flagged.distinct() if "vertex_no" in df.columns else flagged


def _id_columns(df: DataFrame) -> list[str]:
    candidates = ("objectid", "route_id", "from_measure", "to_measure")
    return [column for column in candidates if column in df.columns]


def _predicate(check: Row, df: DataFrame) -> Column:
    return (
        _sql_predicate(check, df)
        if check.check_kind == "sql"
        else _shape_predicate(check)
    )


def _sql_predicate(check: Row, df: DataFrame) -> Column:
    """Validate the check's where_clause against ``df`` and return it as a predicate."""
    if check.where_clause is None:
        raise UnusableCheckError("it has no where_clause")
    # Standard SQL double-quotes identifiers, which Spark would parse as string literals.
    clause = _TEXT_OR_QUOTED_NAME.sub(
        lambda match: f"`{match[1]}`" if match[1] else match[0], check.where_clause
    )
    try:
        # Try both forms: the bare one accepts a trailing token as an alias, and the
        # parenthesized one accepts unbalanced parentheses.
        for variant in (clause, f"({clause}\n)"):
            df.where(variant)
    except PySparkException as error:
        raise UnusableCheckError(str(error).strip().splitlines()[0]) from error
    if check.origin_table in FEATURE_TABLES:
        return expr(clause)
    return when(col("layer") == check.origin_table, expr(clause))


def _shape_predicate(check: Row) -> Column:
    """Build the predicate for the check's kind and threshold."""
    builders = SHAPE_LIMITS | VERTEX_LIMITS
    if check.check_kind not in builders:
        raise UnusableCheckError(f"its kind {check.check_kind} is unknown")
    if check.origin_table not in ("milepoint", "centerline"):
        raise UnusableCheckError(f"{check.origin_table} holds no lines")
    if check.threshold is None or not math.isfinite(check.threshold):
        raise UnusableCheckError("it has no finite threshold")
    return expr(builders[check.check_kind](check.threshold))


def _deduplicate_by_rule(findings: DataFrame) -> DataFrame:
    """Keep the lowest check_id per feature and rule, since records reference rules, not checks."""
    return (
        findings.groupBy("orig_objectid", "origin_table", "rule_id", "route_id")
        .agg(expr("min(struct(check_id, check_title, severity)) AS check"))
        .selectExpr(
            "* EXCEPT (check)",
            "check.check_title",
            "check.severity",
            f"{NO_SESSION}L AS sessionid",
            f"'{BASE_VERSION}' AS version_name",
        )
    )
