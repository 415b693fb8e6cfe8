-- uses: line_vertices
SELECT objectid, vertex_no, route_id, m,
    lag(m) OVER (PARTITION BY objectid ORDER BY vertex_no) AS previous_m
FROM line_vertices WHERE on_active_route AND isfinite(m)
QUALIFY m < previous_m
