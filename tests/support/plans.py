"""Reading physical plans."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


def get_physical_plan(rows):
    """The formatted physical plan; the final one, if the frame has been collected."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def assert_equi_joins_only(rows):
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(rows))


@contextmanager
def inspected_writes():
    """Make every Parquet write fail if its plan has a join without keys."""
    write = DataFrameWriter.parquet

    def inspect_and_write(writer, path):
        assert_equi_joins_only(writer._df)
        write(writer, path)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield
