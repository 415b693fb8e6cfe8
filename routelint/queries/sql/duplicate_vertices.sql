-- uses: line_segments
SELECT origin_table, objectid, vertex_no, x2 AS x, y2 AS y, length_m AS distance_m
FROM line_segments WHERE is_checked AND length_m <= 0.0011
