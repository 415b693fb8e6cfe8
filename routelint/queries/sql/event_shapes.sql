-- uses: active_events, active_routes, route_segments
WITH spans AS (
    SELECT layer, objectid, route_objectid,
        isfinite(from_measure) AND isfinite(to_measure) AND from_measure <> to_measure AS is_span,
        least(from_measure, to_measure) AS low, greatest(from_measure, to_measure) AS high
    FROM active_events
        JOIN (SELECT route_id, min(objectid) AS route_objectid FROM active_routes GROUP BY ALL)
        USING (route_id)
), pieces AS (
    SELECT e.*, vertex_no, x1, y1, m1, dx, dy, m2,
        lag(vertex_no) OVER (PARTITION BY layer, e.objectid ORDER BY vertex_no)
            IS DISTINCT FROM vertex_no - 1 OR m1 NOT BETWEEN low AND high AS opens_path
    FROM spans AS e JOIN route_segments AS s ON s.objectid = route_objectid
    WHERE is_span AND isfinite(m1) AND isfinite(m2)
        AND least(m1, m2) < high AND greatest(m1, m2) > low
), ends AS (
    SELECT *, unnest(IF(opens_path, [0, 1], [1])) AS side,
        sum(opens_path::INT) OVER (PARTITION BY layer, objectid ORDER BY vertex_no) - 1 AS path_no
    FROM pieces
), vertices AS (
    SELECT *, least(greatest(IF(side = 0, m1, m2), low), high) AS m,
        IF(m1 = m2, side, (m - m1) / (m2 - m1)) AS fraction
    FROM ends
), shapes AS (
    SELECT layer, objectid, list(
        {path_no: path_no::INT, x: x1 + fraction * dx, y: y1 + fraction * dy, m: m}
        ORDER BY vertex_no, side) AS shape
    FROM vertices GROUP BY ALL
)
SELECT layer, objectid, route_objectid, coalesce(len(shape), 0)::INT AS vertex_count, shape
FROM spans LEFT JOIN shapes USING (layer, objectid)
