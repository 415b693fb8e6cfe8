-- uses: drawn_lines
WITH listed AS (
    SELECT * EXCLUDE (shape, from_date, to_date),
        generate_subscripts(shape, 1)::INT AS vertex_no, unnest(shape, recursive := true)
    FROM drawn_lines
), marked AS (
    SELECT *, vertex_no = 1 OR path_no IS DISTINCT FROM
        lag(path_no) OVER (PARTITION BY origin_table, objectid ORDER BY vertex_no) AS starts_path
    FROM listed
)
SELECT *,
    coalesce(isfinite(x) AND isfinite(y), false) AS is_finite,
    origin_table = 'milepoint' AND is_active AS on_active_route,
    max(CASE WHEN starts_path THEN vertex_no END)
        OVER (PARTITION BY origin_table, objectid ORDER BY vertex_no) AS path_start
FROM marked
