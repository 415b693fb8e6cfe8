-- uses: active_routes
WITH mainline AS (
    SELECT *, shape[1] AS head, shape[-1] AS tail, TRY_CAST(county_order AS INT) AS order_no
    FROM active_routes
    WHERE roadway_type IN (1, 3) AND direction IN ('0', '1')
        AND regexp_full_match(county_order, '[0-9]{2}')
        AND isfinite(shape[1].x) AND isfinite(shape[1].y)
        AND isfinite(shape[-1].x) AND isfinite(shape[-1].y)
)
SELECT a.objectid, a.dot_id, a.county_order, b.objectid AS next_objectid,
    sqrt((a.tail.x - b.head.x) ^ 2 + (a.tail.y - b.head.y) ^ 2) AS gap_m
FROM mainline AS a JOIN mainline AS b ON a.dot_id = b.dot_id AND a.order_no + 1 = b.order_no
QUALIFY row_number() OVER (PARTITION BY a.objectid ORDER BY gap_m, b.objectid) = 1
    AND gap_m > 0.0011
