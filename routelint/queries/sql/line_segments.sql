-- uses: line_vertices
SELECT q.origin_table, q.objectid, q.route_id, q.is_active, q.is_checked, q.on_active_route,
    q.vertex_no, p.x AS x1, p.y AS y1, p.m AS m1, q.x AS x2, q.y AS y2, q.m AS m2,
    x2 - x1 AS dx, y2 - y1 AS dy, sqrt(dx * dx + dy * dy) AS length_m,
    least(x1, x2) AS west, greatest(x1, x2) AS east,
    least(y1, y2) AS south, greatest(y1, y2) AS north
FROM line_vertices AS p JOIN line_vertices AS q
    ON p.origin_table = q.origin_table AND p.objectid = q.objectid AND p.vertex_no + 1 = q.vertex_no
WHERE p.is_finite AND q.is_finite AND NOT q.starts_path
