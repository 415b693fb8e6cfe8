-- uses: route_segments
SELECT a.objectid, a.vertex_no, a.route_id, a.x2 AS x, a.y2 AS y
FROM route_segments AS a JOIN route_segments AS b
    ON a.objectid = b.objectid AND a.vertex_no + 1 = b.vertex_no
WHERE -(a.dx * b.dx + a.dy * b.dy) > cos(radians(30)) * a.length_m * b.length_m
