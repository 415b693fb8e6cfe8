"""Deduplicate findings, assign record IDs and write them to the review table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.functions.values import timestamp_literal
from routelint.operators.joins import lookup_join
from routelint.sources.outputs import PartitionedTable
from routelint.sources.schemas import MEASURED_VERTEX, SCHEMAS
from routelint.sources.small import empty_table
from routelint.sources.workspace import materialize

RECORD_SCHEMA = (
    f"{SCHEMAS['review_record']}, check_title STRING, shape ARRAY<{MEASURED_VERTEX}>"
)

FINDING_KEYS = ("orig_objectid", "origin_table", "rule_id", "version_name")

# Deduplication keys by scope: within one session, or across the entire review store.
DUPLICATE_KEYS = {"session": (*FINDING_KEYS, "sessionid"), "store": FINDING_KEYS}

# Sentinel sessionid for records that were not produced by an editor's job.
NO_SESSION = 0

# Sessions are bucketed because one partition per session would create many small files.
SESSION_BUCKETS = 32

# Number of interleaved ID sequences for new records, each small enough to number in one task.
_ID_BUCKETS = 65_536


def mark_new_findings(
    findings: DataFrame, records: DataFrame, scope: str = "session"
) -> DataFrame:
    """Add an ``is_new`` column that is true if no record of any status matches the finding."""
    dedup_keys = DUPLICATE_KEYS[scope]
    existing_keys = (
        records.selectExpr(*dedup_keys).distinct().selectExpr("*", "false AS is_new")
    )
    return lookup_join(
        findings, existing_keys, dedup_keys, "left", match_nulls=True
    ).fillna({"is_new": True})


def get_max_record_id(records: DataFrame) -> int:
    return records.selectExpr("coalesce(max(record_id), 0)").first()[0]


def create_open_records(
    findings: DataFrame, last_id: int, created_at: datetime
) -> DataFrame:
    """Convert distinct findings to open records with IDs greater than ``last_id``.

    IDs are derived deterministically from the findings, so task retries and reruns reproduce them.
    """
    keys_sql = ", ".join(DUPLICATE_KEYS["session"])
    row_number_expr = f"row_number() OVER (PARTITION BY series ORDER BY {keys_sql})"
    return (
        findings.selectExpr("*", f"pmod(xxhash64({keys_sql}), {_ID_BUCKETS}) AS series")
        .selectExpr(
            "*", f"({row_number_expr} - 1L) * {_ID_BUCKETS} + series + 1 AS serial"
        )
        .selectExpr(
            f"{last_id}L + serial AS record_id",
            *findings.columns,
            "'open' AS review_status",
            f"{timestamp_literal(created_at)} AS created_at",
        )
    )


class ReviewTable:
    """A persisted review table, partitioned by session bucket, with idempotent appends.

    ``history`` holds earlier records stored elsewhere; new record IDs start above its maximum ID.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        self._table = PartitionedTable(
            spark, path, f"{RECORD_SCHEMA}, session_bucket INT", "session_bucket"
        )
        self._nothing = empty_table(spark, RECORD_SCHEMA)
        self._history = self._nothing if history is None else history
        self._last_id: int | None = None

    def read(self, sessionid: int | None = None) -> DataFrame:
        """Read all records, or a single session's records using partition pruning."""
        if not self._table.exists():
            return self._nothing
        records = self._table.read()
        if sessionid is not None:
            records = records.where(
                f"session_bucket = {sessionid % SESSION_BUCKETS} AND sessionid = {sessionid:d}"
            )
        return records.drop("session_bucket")

    def add_findings(
        self,
        findings: DataFrame,
        created_at: datetime,
        scope: str = "session",
        sessionid: int | None = None,
        attach_shapes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Append new findings as open records and return the number appended.

        If all findings share one ``sessionid``, session-scoped deduplication reads only that session.
        ``attach_shapes`` runs after IDs are assigned, which keeps the shapes out of two shuffles.
        """
        existing_records = self.read(sessionid if scope == "session" else None)
        dedup_keys = DUPLICATE_KEYS[scope]
        new_findings = lookup_join(
            findings,
            existing_records.select(*dedup_keys),
            dedup_keys,
            "anti",
            match_nulls=True,
        )
        if self._last_id is None:
            used_ids = (
                self.read().select("record_id").union(self._history.select("record_id"))
            )
            self._last_id = get_max_record_id(used_ids)
        records = create_open_records(new_findings, self._last_id, created_at)
        if attach_shapes:
            records = attach_shapes(materialize(records))
        return self._append(records, many_sessions=sessionid is None)

    def add_records(self, records: DataFrame) -> int:
        """Append records unchanged, skipping IDs already present, and return the number appended."""
        new_records = records.join(self.read().select("record_id"), "record_id", "anti")
        return self._append(new_records, many_sessions=True)

    def _append(self, records: DataFrame, many_sessions: bool) -> int:
        bucketed_records = self._nothing.unionByName(
            records, allowMissingColumns=True
        ).selectExpr(
            *self._nothing.columns,
            f"int(pmod(sessionid, {SESSION_BUCKETS})) AS session_bucket",
        )
        if many_sessions:
            # Rebalancing stops every task writing to every partition, while still splitting large ones.
            # Sorting lets single-session reads skip the row groups of other sessions.
            bucketed_records = bucketed_records.hint("rebalance", "session_bucket")
            bucketed_records = bucketed_records.sortWithinPartitions(
                "session_bucket", "sessionid"
            )
        write_metrics = self._table.append(
            bucketed_records, count="count(*)", last_id="coalesce(max(record_id), 0)"
        )
        if self._last_id is not None:
            self._last_id = max(self._last_id, write_metrics["last_id"])
        return write_metrics["count"]
