"""Reference DuckDB SQL used in tests to validate the results of some corpus queries."""

from __future__ import annotations

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


QUALITY_RULES_SQL = _read_sql("quality_rules")
SUBSTRING_DEDUP_SQL = _read_sql("substring_dedup")
BENCHMARK_DECONTAMINATION_SQL = _read_sql("benchmark_decontamination")
JACCARD_JOIN_SQL = _read_sql("jaccard_join")
