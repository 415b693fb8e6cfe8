"""Test rule edge cases on datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from routelint.checks import roadways
from routelint.config import AS_OF, METRES_PER_MILE
from routelint.queries import attributes, editing, events, geometry
from routelint.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.rows import EDITED_FIELDS, make_edit, make_event, route, shape


def test_validity_period_bounds_are_inclusive(spark, make_data):
    microsecond = timedelta(microseconds=1)
    routes = [
        route(1, from_date=AS_OF, to_date=AS_OF),
        route(2, from_date=None),
        route(3, from_date=AS_OF + microsecond),
        route(4, to_date=AS_OF - microsecond),
    ]
    extract = geometry.active_route_extract(spark, make_data(milepoint=routes))
    assert collect_sorted_rows(extract.select("objectid")) == [(1,), (2,)]


def test_empty_string_and_zero_count_as_missing_but_similar_strings_do_not(
    spark, make_data
):
    routes = [
        route(1, signing="", roadway_feature=0, parkway_flag=None),
        route(
            2, signing=" ", route_number="0", route_suffix="None", route_qualifier=None
        ),
        route(3, roadway_type=3),
        route(4, roadway_type=3, route_number="912"),
        route(5, roadway_type=3, route_number="912\n"),
    ]
    violations = attributes.roadway_type_violations(spark, make_data(milepoint=routes))
    assert collect_sorted_rows(violations.select("objectid", "rule_id")) == [
        *((2, rule_id) for rule_id in ("A6", "A7", "A8", "A9")),
        (3, "A12"),
        (3, "A14"),
        (5, "A14"),
    ]


def test_county_order_may_start_above_one_and_route_pair_is_reported_once(
    spark, make_data
):
    orders = [
        ("02", "0"),
        (" 3", "0"),
        ("05", "2"),
        ("05", "1"),
        ("07", "0"),
        ("07", "1"),
    ]
    routes = [
        route(objectid, dot_id="000001", county_order=order, direction=direction)
        for objectid, (order, direction) in enumerate(orders, 1)
    ]
    violations = attributes.county_order_violations(spark, make_data(milepoint=routes))
    assert collect_sorted_rows(violations.select("objectid", "rule_id")) == [
        (3, "C5"),
        (5, "C5"),
        (6, "C5"),
    ]


def test_attributes_can_be_compared_by_column_and_per_roadway(spark, make_data):
    data_dir = make_data(
        milepoint=[
            route(1, dot_id="a", route_number="12A"),
            route(2, dot_id="a", route_number="12", route_suffix="A"),
            *(
                route(n, dot_id="b", signing="SR" if n == 3 else None)
                for n in (3, 4, 5)
            ),
            *(
                route(n, dot_id="c", signing="SR" if n == 6 else None)
                for n in (6, 7, 8)
            ),
        ]
    )
    routes = read_table(spark, data_dir, "milepoint")
    assert roadways.find_inconsistent_groups(routes).count() == 2
    assert roadways.find_inconsistent_groups(routes, by_column=True).count() == 3
    assert roadways.find_attribute_outliers(routes).isEmpty()
    per_roadway = roadways.find_attribute_outliers(routes, within=["dot_id"])
    assert collect_sorted_rows(per_roadway.select("objectid")) == [(3,), (6,)]


def test_buffer_has_round_caps_and_includes_boundary(spark, make_data):
    coordinates = [(50, 10), (50, 10.001), (106, 8), (108, 8)]
    points = [
        {"objectid": n, "x": x, "y": y} for n, (x, y) in enumerate(coordinates, 1)
    ]
    data_dir = make_data(
        milepoint=[route(9, (0, 0), (100, 0), **EDITED_FIELDS)],
        calibration_point=points,
    )
    assert collect_sorted_rows(
        editing.area_of_interest(spark, data_dir).select("objectid")
    ) == [(1,), (3,), (9,)]


def test_finds_leading_interior_and_trailing_gaps_ignoring_submillimetre_gaps(
    spark, make_data
):
    intervals = [(0.1, 0.5), (0.2, 0.3), (0.5000005, 0.6), (0.7, 0.9), (2.0, 3.0)]
    data_dir = make_data(
        milepoint=[route(1, (0, 0), (METRES_PER_MILE, 0))],
        route_event=[
            make_event(n, 1, *interval) for n, interval in enumerate(intervals)
        ],
    )
    gaps = events.event_gaps(spark, data_dir).where(
        "layer IN ('functional_class', 'lanes_p')"
    )
    assert collect_sorted_rows(
        gaps.select("layer", "gap_no", "from_measure", "to_measure")
    ) == [
        ("functional_class", 1, 0.0, 0.1),
        ("functional_class", 2, 0.6, 0.7),
        ("functional_class", 3, 0.9, 1.0),
        ("lanes_p", 1, 0.0, 1.0),
    ]


def test_versions_differing_only_in_metadata_do_not_conflict(spark, make_data):
    edits = [
        make_edit(1, 1, shape=[None], version_name="a", edit_op="insert"),
        make_edit(2, 1, shape=[{}], version_name="b", edited_by="EDITOR5"),
        make_edit(3, 2, shape=None, version_name="a"),
        make_edit(4, 2, shape=[], version_name="b"),
    ]
    conflicts = editing.version_conflicts(spark, make_data(milepoint_edit=edits))
    assert collect_sorted_rows(conflicts) == [(2, 2, 2, "update", "b")]


def test_coverage_reports_any_number_of_layers(spark, make_data):
    layer_events = [
        make_event(1, 1, 0.0, 0.5, layer=f"layer {n}") for n in range(10_001)
    ]
    data_dir = make_data(
        milepoint=[route(1, (0, 0), (METRES_PER_MILE, 0))], route_event=layer_events
    )
    assert (
        events.event_coverage(spark, data_dir).where("covered_miles = 0.5").count()
        == 10_001
    )
