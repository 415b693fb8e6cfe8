"""Generate a small random route inventory with a high rate of edge cases.

All data is synthetic and much of it is deliberately corrupt: nulls, NaN, ties, duplicate rows,
coincident geometries, a high-degree node, outlier vertices, version cycles and one skewed route ID.
"""

import math
import random
from datetime import datetime, timedelta

from routelint.config import AS_OF, BASE_VERSION, DEFAULT_EDIT_VERSION, EVENT_LAYERS
from tests.support.rows import OLD_DATE, make_check, make_job_tables, shape

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
SKEWED_ROUTE_ID = "000000001"
ROUTE_IDS = [
    *(f"{number:09d}" for number in range(2, 60)),
    *[SKEWED_ROUTE_ID] * 20,
    *[None, "", " 000000002", "000000002\n", "٠٠٠٠٠٠٠٠٢", "12345678"],
]
OWNERS = [
    "SVC\\Editor4",
    "editor4",
    "SVC\\EDITOR5",
    "svc\\Editor5\\x",
    "SVC\\",
    "Zoë",
    None,
]
EDITORS = [
    "EDITOR4",
    "editor4@SVC",
    "Editor4",
    "editor5@SVC",
    "EDITOR5",
    "ZOË",
    "",
    "@SVC",
    None,
]
TICK = timedelta(microseconds=1)

# Daylight saving time starts shortly after this in the test time zone, skipping an hour.
BEFORE_DST_CHANGE = datetime(2014, 3, 9)


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, odds=0.15):
        return self.choice(alternatives) if self.random() < odds else default

    def ids(self, count):
        """Return distinct IDs in random order, some negative and some exceeding 32 bits."""
        return [
            n if n < count else n + 2**40
            for n in self.sample(range(-20, 2 * count), count)
        ]

    def dates(self):
        edge_dates = (
            None,
            AS_OF,
            AS_OF + TICK,
            AS_OF - TICK,
            datetime(2007, 1, 1),
            datetime(1999, 1, 1),
        )
        return {
            "from_date": self.mostly(OLD_DATE, *edge_dates),
            "to_date": self.mostly(None, *edge_dates),
        }

    def spot(self):
        return 50.0 * self.randint(-12, 12), 50.0 * self.randint(-12, 12)

    def line(self):
        selector = self.random()
        if selector < 0.05:
            return self.pick(
                None, [], [None], shape(self.spot()), shape(*[self.spot()] * 2)
            )
        if selector < 0.15:
            return shape((0.0, 50.0), (100.0, 50.0), (100.0, 300.0))
        if selector < 0.25:
            return shape(
                (256.0, -256.0), (256 + self.uniform(-40, 40), self.uniform(-300, -200))
            )
        points = [self.spot()]
        for _ in range(self.randint(1, 5)):
            dx, dy = self.pick((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-2, 1))
            step = self.mostly(
                50.0, 0.0, 2**-10, 0.5, 25.0, 40.0, 43.0, 300.0, odds=0.4
            )
            points.append((points[-1][0] + dx * step, points[-1][1] + dy * step))
        outliers = [(3e5, 1e5), (-2e5, 7e4), (2.0**25, 2.0**24)]
        points += self.mostly(
            [], [points[0]], [points[0]], [self.choice(outliers)], odds=0.08
        )
        return [
            self.damaged(vertex)
            for vertex in shape(*points, path_no=self.pick(0, 0, None))
        ]

    def damaged(self, vertex):
        corruptions = [
            {self.choice("xym"): self.choice(NOT_FINITE)},
            {"m": self.pick(0.0, -0.0, 0.0004, 0.0005, 0.05, -1.0)},
            {"path_no": self.pick(1, None)},
            {"seg_type": self.pick("arc", "Line", "spiral", None)},
        ]
        return self.mostly(
            vertex,
            None,
            *(vertex | corruption for corruption in corruptions * 3),
            odds=0.12,
        )

    def route(self):
        return self.dates() | {
            "route_id": self.choice(ROUTE_IDS),
            "dot_id": self.mostly(
                f"{self.randrange(70):06d}", "000000", "000000", None, "", odds=0.3
            ),
            "county_order": self.mostly(
                self.pick("01", "01", "02", "03"),
                *(
                    None,
                    "00",
                    "29",
                    "28",
                    "2",
                    " 02\t",
                    "+4",
                    "-1",
                    "1.5",
                    "x",
                    "1234567890",
                ),
                odds=0.3,
            ),
            "county": self.pick("C01", "C02", "c01", None),
            "direction": self.pick("0", "0", "0", "1", "2", "3", "", None),
            "roadway_type": self.pick(1, 1, 1, 1, 1, 2, 3, 3, 4, 5, None),
            "signing": self.mostly(None, "", " ", "SR", "None"),
            "route_number": self.mostly(
                None, "", "0", "12", "12A", "901", "9011", odds=0.3
            ),
            "route_suffix": self.mostly(None, "", "A"),
            "route_qualifier": self.mostly(10, None, 0, 3),
            "parkway_flag": self.mostly("F", "T", "t", None),
            "roadway_feature": self.mostly(None, 0, 1),
            "edited_by": self.choice(EDITORS),
            "edited_date": self.mostly(
                datetime(2014, self.randint(1, 4), 1), OLD_DATE, None
            ),
            "shape": self.line(),
        }

    def measure(self):
        jitter = self.mostly(0.0, 5e-7, -5e-7, 1e-6)
        return self.mostly(self.randint(-1, 30) / 100 + jitter, *NOT_FINITE, odds=0.02)


def generate_edge_case_tables(seed):
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    routes = [rng.route() | {"objectid": objectid} for objectid in rng.ids(260)]
    centerlines = [
        rng.dates() | {"objectid": n, "shape": _generate_centerline(rng, routes)}
        for n in rng.ids(200)
    ]
    workflow_tables = _generate_workflow_tables(rng)
    versions = [version["version_name"] for version in workflow_tables["db_version"]]
    codes = {
        "county": ["C01"],
        "direction": "0123",
        "roadway_type": "1235",
        "Signing": ["SR"],
    }
    return workflow_tables | {
        "milepoint": routes,
        "centerline": centerlines,
        "calibration_point": [
            _generate_calibration_point(rng, routes) | {"objectid": n}
            for n in rng.ids(300)
        ],
        "route_event": [
            row
            for layer in (*EVENT_LAYERS, "signs")
            for row in _generate_events(rng, layer)
        ],
        "milepoint_edit": _generate_edits(rng, routes, versions),
        "review_record": [
            _generate_review_record(rng, routes) | {"record_id": n}
            for n in rng.ids(2500)
        ],
        "domain_value": [
            {"field_name": f, "code": code} for f in codes for code in codes[f]
        ],
        "check_rule": _generate_checks(rng),
    }


def _generate_centerline(rng, routes):
    vertices = rng.choice(routes)["shape"] or []
    return rng.pick(vertices, vertices[::-1], vertices[1:], vertices[:2], rng.line())


def _generate_calibration_point(rng, routes):
    parent_route = rng.choice(routes)
    vertex = rng.choice(parent_route["shape"] or [None]) or {
        "x": 0.0,
        "y": 0.0,
        "m": 0.0,
    }
    offset = rng.mostly(0.0, 0.001, 0.002, 12.5, 900.0, odds=0.4)
    return rng.dates() | {
        "route_id": rng.mostly(parent_route["route_id"], *ROUTE_IDS),
        "x": vertex["x"] and vertex["x"] + offset,
        "y": vertex["y"],
        "measure": rng.mostly(vertex["m"], 100.0, -0.5, 0.01, *NOT_FINITE),
    }


def _generate_events(rng, layer):
    for objectid in rng.ids(220):
        start = rng.measure()
        yield rng.dates() | {
            "objectid": objectid,
            "layer": layer,
            "route_id": rng.mostly(rng.choice(ROUTE_IDS), "999999999", odds=0.03),
            "from_measure": start,
            "to_measure": rng.mostly((start or 0) + 0.01, rng.measure(), start),
            "event_value": rng.pick(1, 1, 2, None),
        }


def _generate_workflow_tables(rng):
    tables = make_job_tables() | {"edit_job": []}
    for job_id in range(100, 140):
        owner = rng.choice(OWNERS)
        tables["edit_job"].append(
            {
                "job_id": str(job_id),
                "owned_by": owner,
                "started_date": rng.mostly(
                    datetime(2014, rng.randint(1, 4), 1), None, OLD_DATE
                ),
                "version_choice": rng.pick("base", "edit", "edit", None),
            }
        )
        account = owner or "nobody"
        case_variants = sorted(
            {account, account.lower(), account.upper(), account.swapcase()}
        )
        for position, username in enumerate(
            rng.choices(case_variants, k=rng.randint(0, 4))
        ):
            session = {
                "username": username,
                "sessionname": rng.mostly(str(job_id), None),
            }
            tables["reviewer_session"].append(
                session | {"sessionid": job_id * 10 + position}
            )
        users = {name.split("\\")[:2][-1] for name in rng.sample(case_variants, 2)}
        for user in sorted(users):
            name = f'"SVC\\{user}".HDS_GENERAL_EDITING_JOB_{job_id}'
            parent = tables["db_version"][-1]["version_name"]
            tables["db_version"].append(
                {
                    "version_name": name,
                    "parent_name": rng.mostly(parent, None, "gone", name, odds=0.08),
                    "created_at": OLD_DATE,
                    "approved": rng.pick(True, True, False, None),
                }
            )
    cyclic_parents = {"a": "b", "b": "c", "c": "a", "A.LOCKROOT": "a"}
    for name, parent in cyclic_parents.items():
        version = {"version_name": name, "parent_name": parent, "created_at": OLD_DATE}
        tables["db_version"].append(version)
    return tables


def _generate_edits(rng, routes, versions):
    edits = []
    targets = [*routes[:60], *(rng.route() | {"objectid": 9000 + n} for n in range(15))]
    for edit_id in rng.ids(300):
        target = rng.choice(targets)
        operation = rng.pick("update", "update", "insert", "delete")
        edited_at = BEFORE_DST_CHANGE + timedelta(minutes=30 * rng.randint(-20, 60))
        edited_at += rng.mostly(timedelta(0), TICK)
        payload = {} if operation == "delete" else rng.pick(target, rng.route())
        metadata = {
            "edit_id": edit_id,
            "version_name": rng.mostly(
                rng.choice(versions), DEFAULT_EDIT_VERSION, "gone", odds=0.5
            ),
            "edit_op": operation,
            "objectid": target["objectid"],
            "edited_date": edited_at,
            "received_at": edited_at
            + timedelta(hours=1)
            + rng.pick(-TICK, 0 * TICK, TICK),
        }
        edits += [payload | metadata] * rng.mostly(1, 2, 3)
    rng.shuffle(edits)
    return edits


def _generate_review_record(rng, routes):
    feature = rng.mostly(rng.choice(routes), routes[0])
    created_at = BEFORE_DST_CHANGE + timedelta(
        days=rng.pick(0, 40, 200), hours=rng.randint(0, 3)
    )
    return {
        "sessionid": rng.pick(7, 7, 8, 1000),
        "version_name": rng.mostly(BASE_VERSION, DEFAULT_EDIT_VERSION, None, odds=0.4),
        "rule_id": rng.pick(
            "A0", "A1", "A3", "A21", "C3", "G4", "V1", "V6", "T4", "T6", "E3"
        ),
        "origin_table": rng.mostly("milepoint", "centerline", "lanes_p"),
        "orig_objectid": feature["objectid"],
        "route_id": feature["route_id"],
        "severity": rng.pick(5, 1, None),
        "review_status": rng.pick("open", "fixed", "exception", "Open", None),
        "created_at": created_at,
        "closed_at": rng.mostly(
            created_at + timedelta(minutes=rng.randint(-20, 300)), None
        ),
    }


def _generate_checks(rng):
    """Generate checks pairing each rule with each table twice, whether or not it applies."""
    feature_rule_ids = [
        f"{prefix}{number}" for prefix in "BVT" for number in range(1, 10)
    ]
    rule_table_pairs = [
        *(
            (r, t)
            for r in feature_rule_ids
            for t in ("milepoint", "centerline", "calibration_point")
        ),
        *(
            (f"E{number}", layer)
            for number in range(1, 5)
            for layer in (*EVENT_LAYERS, "signs")
        ),
    ]
    entries = [
        (name, *pair)
        for name in ("main", "temp", "test")
        for pair in rule_table_pairs[:-7] * 2
    ]
    return [
        make_check(
            check_id, rule_id, table, catalog_name=name, severity=rng.pick(1, 5, None)
        )
        for check_id, (name, rule_id, table) in zip(rng.ids(len(entries)), entries)
    ]
