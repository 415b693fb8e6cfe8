-- uses: active_routes
SELECT dot_id, county_order, direction, count(*) AS route_count, min(objectid) AS first_objectid
FROM active_routes GROUP BY ALL HAVING count(*) > 1
