-- uses: distances_to_routes, edited_routes
WITH RECURSIVE links AS (
    SELECT objectid, route_objectid FROM distances_to_routes
    WHERE origin_table = 'milepoint' AND objectid IN (SELECT objectid FROM edited_routes)
        AND route_objectid IN (SELECT objectid FROM edited_routes)
), reached (origin, objectid) AS (
    SELECT objectid, objectid FROM links
    UNION SELECT origin, route_objectid FROM reached JOIN links USING (objectid)
)
SELECT objectid, min(origin) AS area_id, count(*) OVER (PARTITION BY min(origin)) AS area_routes
FROM reached GROUP BY objectid
