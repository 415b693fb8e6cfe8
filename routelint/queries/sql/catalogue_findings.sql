-- What every catalogue finds on the whole network, before any limit on the area.
-- uses: date_violations, calibration_measure_violations, route_measure_violations, shape_findings
-- uses: domain_violations, line_relations, calibration_points_off_route, dangles, orphan_routes
-- uses: routes_without_centerline, stream_event_checks, event_overlaps, event_gaps
WITH on_features AS (
    SELECT * FROM shape_findings
    UNION SELECT rule_id, origin_table, objectid FROM date_violations
    UNION SELECT 'B3', 'calibration_point', objectid FROM calibration_measure_violations
    UNION SELECT rule_id, 'milepoint', objectid FROM route_measure_violations
    UNION SELECT 'V9', 'milepoint', objectid FROM domain_violations
    UNION SELECT if(origin_table = 'centerline', 'T1', 'T3'), origin_table, objectid
    FROM line_relations WHERE overlaps_other
    UNION SELECT if(origin_table = 'centerline', 'T2', 'T4'), origin_table, objectid
    FROM line_relations WHERE contains_other
    UNION SELECT 'T5', 'calibration_point', objectid FROM calibration_points_off_route
    UNION SELECT 'T6', 'milepoint', objectid FROM dangles
    UNION SELECT 'T7', 'milepoint', objectid FROM orphan_routes
    UNION SELECT 'T8', 'milepoint', objectid FROM routes_without_centerline
), route_ids AS (
    SELECT origin_table, objectid, route_id FROM drawn_lines
    UNION ALL SELECT 'calibration_point', objectid, route_id FROM calibration_point
), flagged AS (
    SELECT * FROM on_features JOIN route_ids USING (origin_table, objectid)
    UNION SELECT if(reason = 'orphan', 'E1', 'E2'), layer, objectid, route_id
    FROM stream_event_checks
    UNION SELECT 'E3', layer, objectid, route_id FROM event_overlaps
    UNION SELECT 'E4', layer, objectid, route_id FROM event_gaps
), checks AS (
    SELECT DISTINCT ON (catalog_name, rule_id, origin_table) * FROM check_rule ORDER BY check_id
)
SELECT catalog_name, flagged.*, check_title, severity
FROM flagged JOIN checks USING (rule_id, origin_table)
