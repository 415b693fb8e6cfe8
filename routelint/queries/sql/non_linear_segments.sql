-- uses: line_vertices
SELECT objectid, route_id, count(*)::INT AS curve_count, min(vertex_no) AS first_vertex_no
FROM line_vertices WHERE on_active_route AND NOT starts_path AND seg_type <> 'line' GROUP BY ALL
