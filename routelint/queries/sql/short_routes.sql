-- uses: active_route_extract
SELECT objectid, route_id, length_m
FROM active_route_extract WHERE vertex_count > 0 AND length_m <= 1.609344
