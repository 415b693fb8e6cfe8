-- uses: route_segments
SELECT a.objectid, a.route_id, count(*) AS crossing_count
FROM route_segments AS a JOIN route_segments AS b
    ON a.objectid = b.objectid AND a.vertex_no < b.vertex_no
WHERE sign(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1))
        * sign(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) < 0
    AND sign(b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1))
        * sign(b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) < 0
GROUP BY ALL
