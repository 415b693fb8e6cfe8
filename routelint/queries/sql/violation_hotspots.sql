-- uses: cutbacks, dangles, duplicate_vertices
WITH spots AS (
    SELECT objectid, vertex_no, 'cutback' AS kind FROM cutbacks
    UNION ALL SELECT objectid, vertex_no, 'dangle' FROM dangles
    UNION ALL SELECT objectid, vertex_no, 'duplicate'
    FROM duplicate_vertices WHERE origin_table = 'milepoint'
), placed AS (
    SELECT objectid, kind, floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y
    FROM spots JOIN line_vertices USING (objectid, vertex_no) WHERE on_active_route
)
SELECT cell_x, cell_y,
    count(*) FILTER (kind = 'cutback') AS cutback_count,
    count(*) FILTER (kind = 'dangle') AS dangle_count,
    count(*) FILTER (kind = 'duplicate') AS duplicate_count,
    count(DISTINCT objectid) AS routes,
    (SELECT count(*) FROM placed AS near
        WHERE abs(near.cell_x - own.cell_x) <= 1 AND abs(near.cell_y - own.cell_y) <= 1)
        AS nearby_spots
FROM placed AS own GROUP BY cell_x, cell_y
