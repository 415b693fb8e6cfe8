-- uses: active_routes
WITH sides AS (
    SELECT * FROM active_routes WHERE dot_id IS NOT NULL AND county_order IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY dot_id, county_order) <= 2
)
SELECT a.objectid, a.route_id, a.dot_id, a.county_order, a.direction, b.objectid AS partner_objectid
FROM sides AS a LEFT JOIN sides AS b
    ON a.dot_id = b.dot_id AND a.county_order = b.county_order AND a.objectid <> b.objectid
WHERE (CASE WHEN b.objectid IS NULL THEN a.direction = '0'
    ELSE a.direction || '+' || b.direction IN ('0+3', '3+0', '1+2', '2+1') END) IS NOT TRUE
