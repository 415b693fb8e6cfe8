-- uses: line_paths
WITH judged AS (
    SELECT origin_table, objectid, CASE
        WHEN count(path_start) = 0 THEN 'empty'
        WHEN NOT bool_and(is_finite) THEN 'bad_coordinate'
        WHEN min(vertex_count) = 1 THEN 'short_path'
        WHEN bool_and(is_point) THEN 'zero_length' END AS reason
    FROM drawn_lines LEFT JOIN line_paths USING (origin_table, objectid)
    WHERE is_checked GROUP BY ALL
    UNION ALL
    SELECT 'calibration_point', objectid, CASE
        WHEN x IS NULL OR y IS NULL THEN 'empty'
        WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'bad_coordinate' END
    FROM calibration_point
)
SELECT * FROM judged WHERE reason IS NOT NULL
