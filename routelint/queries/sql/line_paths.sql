-- uses: line_vertices
SELECT origin_table, objectid, route_id, on_active_route, path_start,
    count(*)::INT AS vertex_count,
    list({'vertex_no': vertex_no, 'x': x, 'y': y, 'is_finite': is_finite} ORDER BY vertex_no)
        AS vertices,
    bool_and(is_finite) AS is_finite,
    min(x) = max(x) AND min(y) = max(y) AS is_point
FROM line_vertices GROUP BY origin_table, objectid, route_id, on_active_route, path_start
