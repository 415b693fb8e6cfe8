"""Shared Spark session and dataset fixtures."""

import os

import pytest

from routelint.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import make_job_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving, which must not affect timezone-naive timestamps.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes the given tables plus the default job's session and versions.

    All other tables are written empty.
    """
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), **make_job_tables() | tables
    )
