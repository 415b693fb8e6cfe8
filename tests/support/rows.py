"""Factories for test rows. All names and values are synthetic."""

import math
from datetime import datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routelint.config import (
    BASE_VERSION,
    DEFAULT_EDIT_VERSION,
    DEFAULT_JOB,
    METRES_PER_MILE,
)
from routelint.sources.schemas import SCHEMAS

OLD_DATE = datetime(2010, 1, 1)
RECENT_DATE = datetime(2014, 6, 1)

# Marks a route as edited in the default job.
EDITED_FIELDS = {"edited_by": "EDITOR4", "edited_date": RECENT_DATE}


def shape(*points, path_no=0):
    """Build a single-path polyline from the points, with measures in miles from its start."""
    cumulative_metres = accumulate(
        (math.dist(*pair) for pair in pairwise(points)), initial=0.0
    )
    return [
        {
            "path_no": path_no,
            "x": x,
            "y": y,
            "m": m / METRES_PER_MILE,
            "seg_type": "line",
        }
        for (x, y), m in zip(points, cumulative_metres)
    ]


def route(objectid, *points, **overrides):
    """Build a row for an active local road that passes all attribute rules."""
    return {
        "objectid": objectid,
        "route_id": f"{objectid:09d}",
        "dot_id": f"{objectid:06d}",
        "county_order": "01",
        "county": "C01",
        "direction": "0",
        "roadway_type": 1,
        "route_qualifier": 10,
        "parkway_flag": "F",
        "from_date": OLD_DATE,
        "edited_by": "BULKLOAD",
        "edited_date": OLD_DATE,
        "shape": shape(*points),
    } | overrides


def make_edit(edit_id, objectid, *points, **overrides):
    """Build an update row in the default job's version."""
    metadata = {
        "edit_id": edit_id,
        "version_name": DEFAULT_EDIT_VERSION,
        "edit_op": "update",
    }
    return (
        route(objectid, *points)
        | EDITED_FIELDS
        | metadata
        | {"received_at": RECENT_DATE}
        | overrides
    )


def make_event(objectid, route_objectid, from_measure, to_measure, **overrides):
    """Build an active functional-class event on the route identified by ``route_objectid``."""
    return {
        "objectid": objectid,
        "layer": "functional_class",
        "route_id": f"{route_objectid:09d}",
        "from_measure": from_measure,
        "to_measure": to_measure,
        "event_value": 1,
    } | overrides


def make_record(record_id, rule_id, orig_objectid, **overrides):
    """Build an open review record for a base-version route in the default job's session."""
    return {
        "record_id": record_id,
        "sessionid": 7,
        "version_name": BASE_VERSION,
        "rule_id": rule_id,
        "origin_table": "milepoint",
        "orig_objectid": orig_objectid,
        "review_status": "open",
        "created_at": RECENT_DATE,
    } | overrides


def make_check(check_id, rule_id, origin_table="milepoint", **overrides):
    """Build a check row for the main catalogue."""
    return {
        "check_id": check_id,
        "catalog_name": "main",
        "rule_id": rule_id,
        "check_kind": "sql",
        "check_title": f"Check {check_id}",
        "origin_table": origin_table,
        "severity": 5,
    } | overrides


def make_job_tables():
    """Build the session and version tables required by the default job."""
    session = {
        "sessionid": 7,
        "username": DEFAULT_JOB.owner,
        "sessionname": DEFAULT_JOB.job_id,
    }
    versions = [
        {"version_name": name, "created_at": OLD_DATE, "approved": True}
        for name in (BASE_VERSION, DEFAULT_EDIT_VERSION)
    ]
    return {"reviewer_session": [session], "db_version": versions}


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables, defaulting to empty and skipping any passed as ``None``."""
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
