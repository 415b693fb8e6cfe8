-- uses: distances_to_routes, edited_routes
WITH near AS (
    SELECT origin_table, objectid FROM distances_to_routes
    WHERE distance_m <= 10 AND route_objectid IN (SELECT objectid FROM edited_routes)
    UNION SELECT 'milepoint', objectid FROM edited_routes
), listed AS (
    SELECT * FROM (
        SELECT origin_table, objectid, route_id FROM drawn_lines
        UNION ALL SELECT 'calibration_point', objectid, route_id FROM calibration_point
    ) SEMI JOIN near USING (origin_table, objectid)
)
SELECT *,
    origin_table = 'milepoint' AND objectid IN (SELECT objectid FROM edited_routes) AS is_edited
FROM listed
UNION ALL
SELECT layer, objectid, route_id, false FROM route_event
WHERE route_id IN (SELECT route_id FROM listed WHERE origin_table = 'milepoint')
