"""Select the features near edits, which are validated along with the edits themselves."""

from __future__ import annotations

from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.config import EDIT_BUFFER_M
from routelint.editing.selection import explode_editor_aliases
from routelint.operators.grid import CELL_M, SegmentSet, explode_to_regions, join_near
from routelint.operators.joins import (
    lookup_join,
    salted_join,
    materialize_with_join_hint,
)
from routelint.operators.lines import LineSet, junctions, find_proximity_links
from routelint.operators.networks import line_components
from routelint.operators.ordered import OrderedGroups
from routelint.operators.segments import point_segments, segments
from routelint.operators.sieve import BloomFilter
from routelint.session import run_concurrently
from routelint.sources.schemas import FEATURE_TABLES
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize


class FeatureIndex:
    """Spatial index over routes, centerlines and calibration points."""

    _FEATURE = ("table_no", "objectid")
    _NAMED = (f"array{FEATURE_TABLES}[table_no] AS origin_table", "objectid")

    def __init__(self, tables: Tables):
        routes, centerlines, points = (
            tables[name].selectExpr("*", f"{table_no} AS table_no")
            for table_no, name in enumerate(FEATURE_TABLES)
        )
        self._drawings = (
            segments(routes, *self._FEATURE)
            .union(segments(centerlines, *self._FEATURE))
            .union(point_segments(points, *self._FEATURE))
        )

    @cached_property
    def _segments(self) -> SegmentSet:
        return SegmentSet.measure(self._drawings)

    def near_edits(self, edited: DataFrame, radius: float = EDIT_BUFFER_M) -> DataFrame:
        """Return the edited routes and all features within ``radius`` of them.

        The result is materialized, with columns origin_table, objectid and ``is_edited``.
        """
        feature_segments, edited_segments = run_concurrently(
            edited.sparkSession,
            [
                lambda: self._segments,
                lambda: SegmentSet.measure(materialize(segments(edited).distinct())),
            ],
        )
        return materialize(
            join_near(feature_segments, edited_segments, radius, how="semi")
            .selectExpr(*self._NAMED, "false AS is_edited")
            .union(edited.selectExpr("'milepoint'", "objectid", "true"))
            .groupBy("origin_table", "objectid")
            .agg(expr("bool_or(is_edited) AS is_edited"))
        )

    def around(self, lines: DataFrame, radius: float) -> DataFrame:
        """Return origin_table and objectid of all features within ``radius`` of ``lines``.

        ``lines`` must be a subset of the indexed lines. Features are matched by grid cell, so the
        result may contain false positives and duplicates.
        """
        feature_cells = explode_to_regions(self._segments, CELL_M)
        search_cells = explode_to_regions(
            self._segments.subset(segments(lines)), CELL_M, radius
        )
        candidate_dfs = [BloomFilter.of(search_cells, "district").sift(feature_cells)]
        if self._segments.tiers:
            long_segments = SegmentSet.measure(
                search_cells.where("district IS NULL").drop("district")
            )
            candidate_dfs.append(
                join_near(self._segments, long_segments, radius, how="semi")
            )
            candidate_dfs.append(feature_cells.where("district IS NULL"))
        return reduce(
            DataFrame.union, (df.selectExpr(*self._NAMED) for df in candidate_dfs)
        )


class ValidationScope(NamedTuple):
    """The features to validate around a set of edits, and the features to compare them against.

    ``subjects`` and ``surroundings`` may contain extra rows, and the ``route_ids`` Bloom filter may
    match other routes' events. ``area`` is exact: it identifies features by ``area_table`` and
    ``area_objectid``, and routes whose events are in scope by ``area_route_id`` alone.
    """

    subjects: Tables
    surroundings: Tables
    route_ids: BloomFilter
    area: DataFrame

    def within_area(self, findings: DataFrame) -> DataFrame:
        """Filter the subjects' findings to the features and events in ``area``."""
        is_feature = f"origin_table IN {FEATURE_TABLES}"
        keyed_findings = findings.selectExpr(
            "*",
            f"IF({is_feature}, origin_table, NULL) AS area_table",
            f"IF({is_feature}, orig_objectid, NULL) AS area_objectid",
            f"IF({is_feature}, NULL, route_id) AS area_route_id",
        )
        join_keys = self.area.columns
        return lookup_join(
            keyed_findings, self.area, join_keys, "semi", match_nulls=True
        ).drop(*join_keys)


def build_validation_scope(
    tables: Tables, edited: DataFrame, context_radius: float
) -> ValidationScope:
    """Select the features near the edited routes and the context needed to validate them.

    The context is the lines within ``context_radius`` of any part of those features, plus the
    routes that share a route_id with them. Within the area, checks give the same results on these
    two subsets as on the full tables. Bloom filters avoid shuffling the tables at any area size.
    """

    def materialize_tables(**subsets: DataFrame) -> Tables:
        materialized_dfs = run_concurrently(
            tables.spark, [partial(materialize, df) for df in subsets.values()]
        )
        return tables.replacing(**dict(zip(subsets, materialized_dfs, strict=True)))

    def build_bloom_filters(*key_dfs: DataFrame) -> list[BloomFilter]:
        return list(
            run_concurrently(
                tables.spark,
                [partial(BloomFilter.of, df, *df.columns) for df in key_dfs],
            )
        )

    def get_object_ids(table: str, features: DataFrame) -> DataFrame:
        return features.where(f"origin_table = '{table}'").select("objectid")

    feature_index = FeatureIndex(tables)
    area_features = feature_index.near_edits(edited).drop("is_edited")
    area_filters = zip(
        FEATURE_TABLES,
        build_bloom_filters(
            *(get_object_ids(table, area_features) for table in FEATURE_TABLES)
        ),
    )
    subjects = materialize_tables(
        **{
            table: bloom_filter.sift(tables[table])
            for table, bloom_filter in area_filters
        }
    )
    routes, centerlines, points = (subjects[table] for table in FEATURE_TABLES)
    lines = routes.unionByName(centerlines, allowMissingColumns=True).select("shape")
    area_routes = routes.join(
        get_object_ids("milepoint", area_features), "objectid", "semi"
    )
    context_features, route_ids = run_concurrently(
        tables.spark,
        [
            lambda: materialize(
                feature_index.around(lines, context_radius)
                .union(area_features)
                .distinct()
            ),
            lambda: materialize(area_routes.select("route_id").dropna().distinct()),
        ],
    )
    (
        event_filter,
        shared_route_id_filter,
        nearby_route_filter,
        nearby_centerline_filter,
    ) = build_bloom_filters(
        route_ids,
        route_ids.union(points.select("route_id")),
        get_object_ids("milepoint", context_features),
        get_object_ids("centerline", context_features),
    )
    flagged_routes = shared_route_id_filter.mark(
        nearby_route_filter.mark(tables["milepoint"], "is_around"), "is_namesake"
    )
    surroundings = materialize_tables(
        milepoint=flagged_routes.where("is_around OR is_namesake").select(
            routes.columns
        ),
        centerline=nearby_centerline_filter.sift(tables["centerline"]),
    )
    area = area_features.selectExpr(
        "origin_table AS area_table", "objectid AS area_objectid"
    )
    area = area.unionByName(route_ids.toDF("area_route_id"), allowMissingColumns=True)
    return ValidationScope(subjects, surroundings, event_filter, area)


def get_area_of_interest(
    edited: DataFrame, tables: Tables, radius: float = EDIT_BUFFER_M
) -> DataFrame:
    """Return the features near the edited routes and the nearby routes' events, with route_id."""
    area_features = FeatureIndex(tables).near_edits(edited, radius)

    def with_route_id(table: str) -> DataFrame:
        table_features = area_features.where(f"origin_table = '{table}'")
        return table_features.join(
            tables[table].select("objectid", "route_id"), "objectid"
        )

    routes = with_route_id("milepoint")
    route_ids = materialize_with_join_hint(routes.select("route_id").distinct())
    events = lookup_join(tables["route_event"], route_ids, ["route_id"], "semi")
    return (
        events.selectExpr(
            "layer AS origin_table", "objectid", "route_id", "false AS is_edited"
        )
        .unionByName(routes)
        .unionByName(with_route_id("calibration_point"))
        .unionByName(
            area_features.where("origin_table = 'centerline'"), allowMissingColumns=True
        )
    )


def build_work_areas(edited: DataFrame, radius: float = EDIT_BUFFER_M) -> DataFrame:
    """Group the edited routes into connected components of intersecting buffers."""
    return line_components(edited, 2 * radius).selectExpr(
        "objectid", "component AS area_id", "component_size AS area_routes"
    )


def compute_scope_sizes(
    routes: DataFrame, jobs: DataFrame, radius: float = EDIT_BUFFER_M
) -> DataFrame:
    """Count the active routes each job edited, and the routes within ``radius`` of them.

    A route is in scope for all of an editor's jobs that started at or before that editor's latest
    nearby edit. The counts are therefore cumulative sums in reverse chronological order, which
    avoids joining jobs to routes.
    """
    aliases = explode_editor_aliases(jobs).select("editor", "edited_by").distinct()
    edits = lookup_join(routes.where("edited_date IS NOT NULL"), aliases, ["edited_by"])
    edits = materialize(edits.select("editor", "objectid", "edited_date"))
    job_starts = explode_editor_aliases(jobs).where(
        "started_date IS NOT NULL AND edited_by = editor[0]"
    )
    timeline = materialize(
        _latest_edits_near(routes, edits, radius)
        .selectExpr("editor", "edited_date AS moment", "0L AS edited", "stack AS near")
        .union(edits.selectExpr("editor", "edited_date", "1L", "0L"))
        .union(job_starts.selectExpr("editor", "started_date", "0L", "0L"))
        .groupBy("editor", "moment")
        .agg(expr("sum(edited) AS edited"), expr("sum(near) AS near"))
        .selectExpr("*", "TIMESTAMP_NTZ '1970-01-01' - moment AS age")
    )
    cumulative_counts = (
        OrderedGroups.of(timeline, ["editor"], ["age"])
        .preceding(edited_later=("sum", "edited"), near_later=("sum", "near"))
        .rows.selectExpr(
            "editor",
            "moment AS started_date",
            "edited + coalesce(edited_later, 0) AS edited_routes",
            "near + coalesce(near_later, 0) AS area_routes",
        )
    )
    count_cols = ["edited_routes", "area_routes"]
    job_counts = lookup_join(
        job_starts, cumulative_counts, ["editor", "started_date"]
    ).select("job_id", *count_cols)
    return (
        jobs.select("job_id").join(job_counts, "job_id", "left").fillna(0, count_cols)
    )


def _latest_edits_near(routes: DataFrame, edits: DataFrame, radius: float) -> DataFrame:
    """Return each editor's latest edit date on or near each deduplicated route geometry."""
    lines = LineSet.of(routes)
    duplicate_counts = lines.copies.groupBy(expr("original AS objectid")).count()
    max_edited_date = expr("max(edited_date) AS edited_date")
    direct_edits = (
        edits.join(lines.copies, expr("objectid = copy"), "left")
        .groupBy("editor", expr("coalesce(original, objectid) AS objectid"))
        .agg(max_edited_date)
    )
    links = find_proximity_links(lines, radius).selectExpr(
        "stack(2, src, dst, dst, src) AS (objectid, near)"
    )
    nearby_edits = direct_edits.join(links, "objectid").select(
        "editor", "near", "edited_date"
    )
    all_edits = direct_edits.union(nearby_edits)
    if lines.segments.crowded:
        junction_points = (
            junctions(lines.segments)
            .selectExpr("objectid", "struct(x, y) AS spot")
            .distinct()
        )
        junction_edits = (
            direct_edits.join(junction_points, "objectid")
            .groupBy("editor", "spot")
            .agg(max_edited_date)
        )
        all_edits = all_edits.union(
            salted_join(junction_points, junction_edits, "spot").select(
                direct_edits.columns
            )
        )
    return (
        all_edits.groupBy("editor", "objectid")
        .agg(max_edited_date)
        .join(duplicate_counts, "objectid", "left")
        .selectExpr("editor", "edited_date", "1 + coalesce(count, 0) AS stack")
    )
