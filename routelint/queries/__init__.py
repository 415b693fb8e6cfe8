"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the tables, apply the library's checks and define the output schema. Additional parameters
are keyword arguments with defaults. Queries that write take an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from routelint.queries import (
    attributes,
    editing,
    events,
    geometry,
    jobs,
    models,
    reports,
    review,
    streams,
)

_MODULES = (
    jobs,
    attributes,
    geometry,
    events,
    editing,
    review,
    reports,
    models,
    streams,
)


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
