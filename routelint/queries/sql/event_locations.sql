-- uses: active_events, active_routes, route_segments
WITH ends AS (
    SELECT layer, objectid, route_objectid,
        unnest(['from', 'to']) AS side, unnest([from_measure, to_measure]) AS spot
    FROM active_events
        JOIN (SELECT route_id, min(objectid) AS route_objectid FROM active_routes GROUP BY ALL)
        USING (route_id)
), located AS (
    SELECT e.*, x1 + (spot - m1) / (m2 - m1) * dx AS x, y1 + (spot - m1) / (m2 - m1) * dy AS y
    FROM ends AS e LEFT JOIN route_segments AS s ON s.objectid = route_objectid
        AND isfinite(m1) AND isfinite(m2) AND m1 < m2 AND spot BETWEEN m1 AND m2
    QUALIFY row_number() OVER (PARTITION BY layer, e.objectid, side ORDER BY vertex_no) = 1
)
SELECT layer, objectid, a.route_objectid, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y
FROM located AS a JOIN located AS b USING (layer, objectid)
WHERE a.side = 'from' AND b.side = 'to'
