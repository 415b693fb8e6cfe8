-- uses: catalogue_findings
WITH boxes AS (
    SELECT origin_table, objectid, min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north
    FROM line_vertices WHERE is_finite GROUP BY ALL
    UNION ALL SELECT 'calibration_point', objectid, x, x, y, y
    FROM calibration_point WHERE isfinite(x) AND isfinite(y)
), extent AS (
    SELECT min(west) AS west, max(east) AS east, min(south) AS south, max(north) AS north
    FROM boxes WHERE origin_table = 'milepoint'
), outside AS (
    SELECT origin_table, objectid FROM boxes AS b JOIN extent AS e
        ON b.east < e.west OR b.west > e.east OR b.north < e.south OR b.south > e.north
)
SELECT * FROM catalogue_findings ANTI JOIN outside USING (origin_table, objectid)
WHERE catalog_name = 'main'
