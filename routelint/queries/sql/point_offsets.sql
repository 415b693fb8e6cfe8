-- Each active calibration point against every segment of its own routes.
-- uses: active_points, route_segments
SELECT p.objectid, p.route_id, measure, m1, m2, length_m,
    least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0))) AS t,
    sqrt((x - x1 - t * dx) ^ 2 + (y - y1 - t * dy) ^ 2) AS away
FROM active_points AS p LEFT JOIN route_segments USING (route_id)
WHERE isfinite(x) AND isfinite(y)
