WITH ends AS (
    SELECT objectid, route_id,
        CASE WHEN isfinite(shape[1].m) THEN shape[1].m END AS first_m,
        CASE WHEN isfinite(shape[-1].m) THEN shape[-1].m END AS last_m,
        coalesce(len(shape), 0)::INT AS vertex_count
    FROM milepoint
)
SELECT objectid, unnest(list_distinct([
    CASE WHEN first_m IS NULL OR abs(first_m) >= 0.0005 THEN 'B6' END,
    CASE WHEN first_m > last_m THEN 'B7' END,
    CASE WHEN last_m IS NULL THEN 'B8' END,
    CASE WHEN vertex_count > 1500 THEN 'B9' END
])) AS rule_id, route_id, first_m, last_m, vertex_count
FROM ends
