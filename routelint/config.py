"""Tolerances, naming conventions and default parameters of the road inventory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Default as-of timestamp for selecting active rows.
AS_OF = datetime(2015, 1, 1)

METRES_PER_MILE = 1609.344

# Thresholds for the built-in checks. Constants ending in _M are in planar metres.
EARLIEST_DATE = datetime(2007, 1, 1)
MAX_COUNTY_ORDER = 28
MAX_CALIBRATION_MILES = 100.0
MAX_VERTICES = 1500
MIN_ANGLE_DEGREES = 30.0
MIN_LENGTH_M = 1.609344
SNAP_M = 0.0011
DANGLE_M = 14.484096
UNSHARED_M = 0.01
MAX_DRIFT_M = 2.0
EDIT_BUFFER_M = 10.0
START_MEASURE_MILES = 0.0005
MEASURE_TOLERANCE_MILES = 6.21369949494949e-7

# Naming conventions for accounts and versions in the editing database.
ACCOUNT_DOMAIN = "SVC"
BASE_VERSION = "ELRS.Lockroot"
BASE_VERSION_HINT = "lockroot"
EDIT_VERSION_PREFIX = "HDS_GENERAL_EDITING_JOB_"

# Local road, ramp, numbered route and non-mainline.
ROADWAY_TYPES = (1, 2, 3, 5)

# Columns that should match across all routes of a roadway, in signature order.
ROADWAY_ATTRIBUTES = (
    "signing",
    "route_number",
    "route_suffix",
    "roadway_type",
    "route_qualifier",
    "roadway_feature",
    "parkway_flag",
)

# Inventory layers: administrative layers cover the whole road; the others are stored per side.
ADMINISTRATIVE_LAYERS = (
    "functional_class",
    "municipality",
    "maint_jurisdiction",
    "owning_jurisdiction",
)
EVENT_LAYERS = (*ADMINISTRATIVE_LAYERS, "lanes_p", "lanes_r", "width_p", "width_r")


@dataclass(frozen=True)
class EditJob:
    """A workflow job, whose owner and start time determine which edits to validate."""

    job_id: str
    owner: str
    started: datetime


DEFAULT_JOB = EditJob("23004", "SVC\\Editor4", datetime(2014, 1, 1))
DEFAULT_EDIT_VERSION = '"SVC\\EDITOR4".HDS_GENERAL_EDITING_JOB_23004'
