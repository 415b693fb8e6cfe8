"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from routelint import queries
from routelint.cli import main
from routelint.config import DEFAULT_JOB
from routelint.sources.outputs import SnapshotTable
from tests.support.rows import EDITED_FIELDS, OLD_DATE, make_check, route


@pytest.fixture
def locations(make_data, tmp_path):
    routes = [
        route(1, signing="SR", **EDITED_FIELDS),
        route(2, signing="SR"),
        route(3, signing="SR", to_date=OLD_DATE),
    ]
    return ["--input", make_data(milepoint=routes), "--output", str(tmp_path / "out")]


def run_validate_command(*args, job_id=DEFAULT_JOB.job_id):
    job_args = [
        "--job-id",
        job_id,
        "--owner",
        DEFAULT_JOB.owner,
        "--started",
        "2014-01-01",
    ]
    return main(["validate", *job_args, "--stages", "attributes", *args])


@pytest.mark.parametrize(("flag", "findings"), [("false", 1), ("True", 2)])
def test_full_network_flag_is_parsed_from_string(locations, capsys, flag, findings):
    assert run_validate_command(*locations, "--full-network", flag) == 0
    assert (
        f"attributes: {findings} findings, {findings} appended"
        in capsys.readouterr().out
    )


def test_unknown_job_fails_and_logs_error(locations, tmp_path):
    log_file = tmp_path / "run.txt"
    log_args = ["--log-file", str(log_file), "--log-level", "debug"]
    assert run_validate_command(*locations, *log_args, job_id="1") == 1
    assert "no review session for job 1" in log_file.read_text()


@pytest.mark.parametrize(
    "option", [["--stages", "batch", "--catalogue"], ["--version-name"]]
)
def test_unknown_catalogue_or_version_name_fails(locations, capsys, option):
    assert run_validate_command(*locations, *option, "mian") == 1
    assert "mian" in capsys.readouterr().err


@pytest.mark.parametrize(("name", "status"), [("mine", 0), ("mien", 1)])
def test_user_catalogues_run_only_if_they_exist(
    make_data, tmp_path, capsys, name, status
):
    checks = [
        make_check(1, "V7"),
        make_check(2, "U1", catalog_name="mine", where_clause="true"),
    ]
    data_dir = make_data(
        milepoint=[route(1, (0, 0), (1, 0), **EDITED_FIELDS)], check_rule=checks
    )
    options = ["--stages", "batch", "--user-catalogues", name]
    assert (
        run_validate_command("--input", data_dir, "--output", str(tmp_path), *options)
        == status
    )
    assert ("batch: 2 findings" in capsys.readouterr().out) == (status == 0)


def test_as_of_defaults_to_current_time(make_data, tmp_path, capsys):
    data_dir = make_data(
        milepoint=[
            route(1, signing="SR", from_date=datetime(2020, 1, 1), **EDITED_FIELDS)
        ]
    )
    assert run_validate_command("--input", data_dir, "--output", str(tmp_path)) == 0
    assert "attributes: 1 findings" in capsys.readouterr().out


def test_run_command_applies_as_of_and_writes_result(spark, locations, tmp_path):
    assert (
        main(["run", "roadway_type_violations", *locations, "--as-of", "2010-01-01"])
        == 0
    )
    assert SnapshotTable(spark, tmp_path / "out" / "result").read().count() == 3


def test_list_command_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(queries.by_name())


def test_options_are_passed_to_queries_that_accept_them(spark, locations, tmp_path):
    job_args = ["--job", "1", "bulkload", "2009-01-01"]
    assert main(["run", "cutbacks", *locations, *job_args]) == 1
    assert main(["run", "edit_impact_hops", *locations, *job_args]) == 0
    assert (
        SnapshotTable(spark, tmp_path / "out" / "result").read().first().objectid == 2
    )
