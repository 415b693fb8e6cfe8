-- uses: line_paths
SELECT objectid, path_start AS first_vertex_no, route_id, vertex_count
FROM line_paths
WHERE on_active_route AND vertex_count > 1 AND vertices[1].is_finite
    AND vertices[1].x = vertices[-1].x AND vertices[1].y = vertices[-1].y
