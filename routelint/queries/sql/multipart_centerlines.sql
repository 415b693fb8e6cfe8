-- uses: line_paths
SELECT objectid, count(*)::INT AS path_count, sum(vertex_count)::INT AS vertex_count
FROM line_paths WHERE origin_table = 'centerline' GROUP BY objectid HAVING count(*) > 1
