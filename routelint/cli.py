"""Command-line interface: ``validate`` a workflow job, ``run`` a query, or ``list`` the queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from routelint import queries
from routelint.config import EditJob
from routelint.errors import RoutelintError, SettingError
from routelint.plans.catalogue import load_catalogue
from routelint.plans.validation import STAGES, VERSION_CHOICES, Validation, validate
from routelint.review.records import DUPLICATE_KEYS
from routelint.session import build_session
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import Tables

log = logging.getLogger("routelint")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 0 on success, even with findings, and 1 on failure."""
    args = _build_parser().parse_args(argv)
    with _logging_context(args.log_file, args.log_level):
        try:
            args.command(args)
        except RoutelintError as error:
            log.error("%s", error)
            return 1
        except Exception:
            log.exception("the run failed; it is safe to start it again")
            return 1
    return 0


def _validate_command(args: argparse.Namespace) -> None:
    selects_edits = not args.full_network and set(args.stages) != {"network"}
    if selects_edits and args.started is None:
        raise SettingError("--started is needed to select the job's edits")
    validation = Validation(
        job=EditJob(args.job_id, args.owner, args.started or args.as_of),
        as_of=args.as_of,
        stages=args.stages,
        full_network=args.full_network,
        catalogue=args.catalogue,
        user_catalogues=args.user_catalogues,
        check_events=args.check_events,
        version_choice=args.version_choice,
        version_name=args.version_name,
        duplicate_scope=args.duplicate_scope,
        strict=args.strict,
    )
    tables = Tables(build_session(), args.input)
    if "batch" in args.stages:
        for name in (args.catalogue, *args.user_catalogues):
            _require_catalogue(tables, name)
    log.info("judging the network as of %s", args.as_of.isoformat())
    result = validate(tables, validation, args.output, args.run_id)
    for stage, count in result.counts.items():
        print(f"{stage}: {count.findings} findings, {count.appended} appended")


def _run_command(args: argparse.Namespace) -> None:
    query = queries.by_name()[args.query]
    query_params = inspect.signature(query).parameters
    options = {"as_of": args.as_of, "output_dir": args.output}
    if "options" not in query_params:
        options = {
            name: value for name, value in options.items() if name in query_params
        }
    options |= _get_provided_options(args)
    try:
        inspect.signature(query).bind_partial(**options)
    except TypeError as error:
        raise SettingError(f"{args.query} {error}") from error
    spark = build_session()
    if args.catalogue is not None:
        _require_catalogue(Tables(spark, args.input), args.catalogue)
    result = query(spark, args.input, **options)
    if args.output:
        result = SnapshotTable(spark, f"{args.output}/result").replace(result)
    result.show()


def _require_catalogue(tables: Tables, name: str) -> None:
    """Raise if the catalogue does not exist, so a typo is not mistaken for a clean validation."""
    if not load_catalogue(tables, name):
        raise SettingError(f"check_rule has no catalogue {name}")


def _get_provided_options(args: argparse.Namespace) -> dict[str, object]:
    options = {"version_name": args.version_name, "catalogue": args.catalogue}
    if args.job:
        job_id, owner, started = args.job
        options["job"] = EditJob(job_id, owner, datetime.fromisoformat(started))
    return {name: value for name, value in options.items() if value is not None}


def _list_command(_: argparse.Namespace) -> None:
    for name, query in queries.by_name().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _parse_bool(text: str) -> bool:
    """Parse a boolean flag. Workflow tools pass flags as strings, so 'false' must not be truthy."""
    if text.lower() not in ("true", "false", ""):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _build_parser() -> argparse.ArgumentParser:
    logging_parser = argparse.ArgumentParser(add_help=False)
    logging_parser.add_argument("--log-file", help="also append the log to this file")
    logging_parser.add_argument(
        "--log-level", type=str.upper, choices=["DEBUG", "INFO", "WARNING"]
    )
    logging_parser.set_defaults(log_level="INFO")
    input_parser = argparse.ArgumentParser(add_help=False, parents=[logging_parser])
    input_parser.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    input_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time at which rows count as active (default: now)",
    )

    parser = argparse.ArgumentParser(prog="routelint")
    subparsers = parser.add_subparsers(required=True)

    validate_parser = subparsers.add_parser(
        "validate", parents=[input_parser], help="validate one workflow job"
    )
    validate_parser.add_argument(
        "--output", required=True, help="folder of the review table"
    )
    validate_parser.add_argument("--job-id", required=True)
    validate_parser.add_argument(
        "--owner", required=True, help="the job's owner, with or without domain"
    )
    validate_parser.add_argument(
        "--started", type=datetime.fromisoformat, help="when the job began"
    )
    validate_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    validate_parser.add_argument(
        "--full-network",
        type=_parse_bool,
        nargs="?",
        const=True,
        default=False,
        help="check everything instead of the job's edits",
    )
    validate_parser.add_argument(
        "--catalogue", default="main", help="a catalog_name in check_rule"
    )
    validate_parser.add_argument(
        "--user-catalogues",
        nargs="+",
        default=(),
        help="catalogues of own checks to run beside it",
    )
    validate_parser.add_argument(
        "--check-events", type=_parse_bool, default=True, help="false skips event rules"
    )
    validate_parser.add_argument(
        "--version-choice", choices=VERSION_CHOICES, default="base"
    )
    validate_parser.add_argument(
        "--version-name", help="validate this version instead of choosing one"
    )
    validate_parser.add_argument(
        "--strict", action="store_true", help="stop at an unknown roadway type"
    )
    validate_parser.add_argument(
        "--duplicate-scope", choices=DUPLICATE_KEYS, default="session"
    )
    validate_parser.add_argument(
        "--run-id", help="a stopped run's id; with its --as-of, it is resumed"
    )
    validate_parser.set_defaults(command=_validate_command)

    run_parser = subparsers.add_parser(
        "run", parents=[input_parser], help="run one query and show its first rows"
    )
    run_parser.add_argument("query", choices=queries.by_name(), metavar="QUERY")
    run_parser.add_argument(
        "--output", help="folder for the query's tables and its whole result"
    )
    run_parser.add_argument(
        "--job", nargs=3, metavar=("ID", "OWNER", "STARTED"), help="whose edits"
    )
    run_parser.add_argument(
        "--version-name", help="the version, for a query that takes one"
    )
    run_parser.add_argument(
        "--catalogue", help="the catalogue, for a query that takes one"
    )
    run_parser.set_defaults(command=_run_command)

    subparsers.add_parser(
        "list", parents=[logging_parser], help="list the queries"
    ).set_defaults(command=_list_command)
    return parser


@contextmanager
def _logging_context(path: str | None, level: str) -> Iterator[None]:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if path:
        handlers.append(logging.FileHandler(path, encoding="utf-8"))
    log.setLevel(level)
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
