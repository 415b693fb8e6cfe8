-- The least distance from each feature or edit to each active route, where it is up to 20 m.
-- uses: route_segments, distinct_edits
WITH edit_pieces AS (
    SELECT edit_id, unnest(shape[:-2]) AS p, unnest(shape[2:]) AS q
    FROM distinct_edits WHERE edit_op <> 'delete' AND len(shape) > 1
), pieces AS (
    SELECT origin_table, objectid, x1, y1, x2, y2 FROM line_segments
    UNION ALL SELECT 'calibration_point', objectid, x, y, x, y FROM calibration_point
    UNION ALL SELECT 'milepoint_edit', edit_id, p.x, p.y, q.x, q.y
    FROM edit_pieces WHERE p.path_no IS NOT DISTINCT FROM q.path_no
), finite_pieces AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy
    FROM pieces WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
), ends AS (
    -- Each of a pair's four ends, as an offset (u, v) from the start of the other segment.
    SELECT a.origin_table, a.objectid, b.objectid AS route_objectid,
        sign(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1))
            * sign(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) < 0
        AND sign(b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1))
            * sign(b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) < 0 AS crosses,
        unnest([a.x1 - b.x1, a.x2 - b.x1, b.x1 - a.x1, b.x2 - a.x1]) AS u,
        unnest([a.y1 - b.y1, a.y2 - b.y1, b.y1 - a.y1, b.y2 - a.y1]) AS v,
        unnest([b.dx, b.dx, a.dx, a.dx]) AS du,
        unnest([b.dy, b.dy, a.dy, a.dy]) AS dv
    FROM finite_pieces AS a JOIN route_segments AS b
        ON least(a.x1, a.x2) <= b.east + 21 AND greatest(a.x1, a.x2) >= b.west - 21
        AND least(a.y1, a.y2) <= b.north + 21 AND greatest(a.y1, a.y2) >= b.south - 21
), feet AS (
    SELECT *, least(1, greatest(0, (u * du + v * dv) / nullif(du * du + dv * dv, 0))) AS t FROM ends
)
SELECT origin_table, objectid, route_objectid,
    min(CASE WHEN crosses THEN 0 ELSE sqrt((u - t * du) ^ 2 + (v - t * dv) ^ 2) END) AS distance_m
FROM feet GROUP BY ALL HAVING distance_m <= 20
