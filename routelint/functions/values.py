"""SQL literals and predicates for scalar values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta


def double(value: float) -> str:
    """Return a DOUBLE literal. Without the suffix, Spark would parse it as a DECIMAL."""
    return f"{float(value)!r}D"


def timestamp_literal(value: datetime) -> str:
    """Return a timestamp literal without time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval(value: timedelta) -> str:
    """Return an interval literal for comparison with the difference of two timestamps."""
    return f"INTERVAL '{value.total_seconds():f}' SECOND"


def all_finite(*values: str) -> str:
    """True if no value is null, NaN or infinite. Never evaluates to null."""
    condition = " AND ".join(f"abs({value}) < double('inf')" for value in values)
    return f"coalesce({condition}, false)"


def is_n_digits(value: str, num_digits: int) -> str:
    """True if the string is exactly ``num_digits`` ASCII digits. Never evaluates to null."""
    return rf"coalesce({value} RLIKE r'\A[0-9]{{{num_digits}}}\z', false)"


def is_active_at(timestamp_expr: str) -> str:
    """True if the row is valid at the given timestamp expression. Null bounds are open-ended."""
    return (
        f"((from_date IS NULL OR from_date <= {timestamp_expr})"
        f" AND (to_date IS NULL OR to_date >= {timestamp_expr}))"
    )


def is_active_as_of(as_of: datetime) -> str:
    """True if the row is valid at ``as_of``. Both bounds are inclusive."""
    return is_active_at(timestamp_literal(as_of))


def struct(columns: Iterable[str]) -> str:
    """Return a struct of the columns, which compares and sorts field by field."""
    return f"struct({', '.join(columns)})"


def labels_where(predicates: Mapping[str, str]) -> str:
    """Return an array of the labels whose predicate is true, or null if there are none.

    Uses ``concat_ws`` and ``split`` because an array ``filter`` would disable codegen for the
    predicates.
    """
    labels = ", ".join(
        f"IF({predicate}, '{label}', NULL)" for label, predicate in predicates.items()
    )
    return f"split(nullif(concat_ws(',', {labels}), ''), ',')"
