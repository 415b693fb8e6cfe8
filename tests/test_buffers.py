"""Tests for dissolved buffers: areas against formulas, and boundaries against brute force."""

import math
from itertools import pairwise

import numpy as np
import pytest

from routelint import tuning
from routelint.operators.buffers import buffer_polygons, buffer_areas
from routelint.queries.editing import (
    edit_area_clusters,
    edit_buffer_area,
    edit_buffer_polygons,
)
from routelint.session import overridden
from tests.support.compare import collect_sorted_rows
from tests.support.plane import distances_to_segment, assemble_rings, winding_numbers
from tests.support.rows import EDITED_FIELDS, route, shape

DISC_AREA = math.pi * 100


@pytest.fixture
def figures(make_data):
    square = [(0, 0), (200, 0), (200, 200), (0, 200), (0, 0)]
    disjoint_paths = shape((0, 900), (50, 900)) + shape((0, 980), (50, 980), path_no=1)
    return make_data(
        milepoint=[
            route(1, *square, **EDITED_FIELDS),
            route(2, *square[:2], **EDITED_FIELDS),
            route(3, (500, 500), (500, 500), **EDITED_FIELDS),
            route(4, (-9000, -100), (9000, -100), **EDITED_FIELDS),
            route(5, (-9000, -100.2), (9000, -100.2), **EDITED_FIELDS),
            route(6, shape=disjoint_paths, **EDITED_FIELDS),
            route(7, (700, 700), **EDITED_FIELDS),
            route(8, (200, 200), (500, 500)),
        ]
    )


def test_buffer_areas_match_formulas(spark, figures):
    assert collect_sorted_rows(edit_buffer_area(spark, figures)) == [
        (1, 2, pytest.approx(800 * 20 - 400 + DISC_AREA, rel=0.02)),
        (3, 1, pytest.approx(DISC_AREA, rel=0.02)),
        (4, 2, pytest.approx(18000 * 20.2 + DISC_AREA, rel=0.02)),
        (6, 1, pytest.approx(2 * (1000 + DISC_AREA), rel=0.02)),
    ]


def test_closed_loop_has_hole_and_only_disjoint_paths_yield_multiple_polygons(
    spark, figures
):
    polygons_df = edit_buffer_polygons(spark, figures).dropDuplicates(["polygon_id"])
    hole_counts = collect_sorted_rows(polygons_df.select("area_id", "hole_count"))
    assert hole_counts == [(1, 1), (3, 0), (4, 0), (6, 0), (6, 0)]


def make_segments_df(spark, *polylines):
    rows = [
        (area_id, *map(float, (*start, *end)))
        for area_id, polyline in enumerate(polylines, 1)
        for start, end in pairwise(polyline)
    ]
    return spark.createDataFrame(rows, ["area_id", "x1", "y1", "x2", "y2"])


def test_large_loop_yields_same_polygon_with_one_hole_at_any_tile_size(spark):
    loop_df = make_segments_df(
        spark, [(0, 0), (8300, 0), (8300, 8300), (0, 8300), (0, 0)]
    )
    ids = set()
    for tile_size_m in (1000, 8192):
        pieces = buffer_polygons(loop_df, 10.0, tile_size_m).collect()
        shell, hole = sorted(
            (ring for ring, _ in assemble_rings(pieces)), key=lambda ring: ring.is_hole
        )
        assert (shell.is_hole, hole.is_hole, shell.hole_count) == (False, True, 1)
        assert hole.ring_sq_m == pytest.approx(8280**2, rel=1e-5)
        ids.add((shell.polygon_id, hole.polygon_id, hole.ring_id))
    [(shell_polygon_id, hole_polygon_id, _)] = ids
    assert shell_polygon_id == hole_polygon_id


def test_outlier_vertex_does_not_corrupt_buffer_areas(spark):
    # The spike's two sides start 10 m apart, so their dissolved buffer is 25 m wide on average.
    segments_df = make_segments_df(
        spark, [(0, 0), (100, 0)], [(0, 900), (1e15, 900), (0, 910)]
    )
    assert collect_sorted_rows(buffer_areas(segments_df, 10.0)) == [
        (1, pytest.approx(2000 + DISC_AREA, rel=0.02)),
        (2, pytest.approx(25e15, rel=0.02)),
    ]
    rings = assemble_rings(buffer_polygons(segments_df, 10.0).collect())
    assert sorted(ring.area_id for ring, _ in rings) == [1, 2, 2]


def test_areas_polygons_and_clusters_are_consistent(spark, small_dir):
    clusters_df = (
        edit_area_clusters(spark, small_dir).select("area_id", "area_routes").distinct()
    )
    rings_df = edit_buffer_polygons(spark, small_dir).dropDuplicates(["ring_id"])
    signed_areas_df = rings_df.selectExpr(
        "area_id", "IF(is_hole, -1, 1) * ring_sq_m AS ground"
    )
    polygon_areas = dict(
        collect_sorted_rows(signed_areas_df.groupBy("area_id").sum("ground"))
    )
    expected = [
        (*cluster, pytest.approx(polygon_areas[cluster[0]], rel=0.02))
        for cluster in collect_sorted_rows(clusters_df)
    ]
    assert collect_sorted_rows(edit_buffer_area(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("sheet_m", "slice_rows"), [(8192, 50_000), (16, 50_000), (8192, 8)]
)
def test_random_walk_buffer_covers_points_within_radius(spark, sheet_m, slice_rows):
    rng = np.random.default_rng(5)
    polyline = (rng.integers(-4, 5, size=(120, 2)) * 15.0).cumsum(axis=0)
    segments_df = make_segments_df(spark, polyline)
    with overridden(spark, {tuning.SLICE_ROWS.key: slice_rows}):
        rings = list(
            assemble_rings(buffer_polygons(segments_df, 10.0, sheet_m).collect())
        )
        area_sq_m = buffer_areas(segments_df, 10.0, sheet_m).first().area_sq_m

    bbox_min = polyline.min(axis=0) - 11
    bbox_max = polyline.max(axis=0) + 11
    samples = rng.uniform(bbox_min, bbox_max, size=(200_000, 2))
    distances = np.min(
        [
            distances_to_segment(samples, start, end)
            for start, end in pairwise(polyline)
        ],
        axis=0,
    )
    assert area_sq_m == pytest.approx(
        np.mean(distances <= 10) * np.prod(bbox_max - bbox_min), rel=0.02
    )

    non_boundary_indices = np.flatnonzero(abs(distances - 10) > 0.6)[:20_000]
    windings = sum(
        winding_numbers(samples[non_boundary_indices], points) for _, points in rings
    )
    assert (windings == (distances[non_boundary_indices] < 10)).all()
    [shell] = [points for ring, points in rings if not ring.is_hole]
    assert {ring.hole_count for ring, _ in rings} == {len(rings) - 1}
    assert all(
        winding_numbers(points, shell).any() for ring, points in rings if ring.is_hole
    )
