-- uses: point_offsets
SELECT objectid, route_id, min(away) AS distance_m
FROM point_offsets GROUP BY ALL HAVING distance_m IS NULL OR distance_m > 0.0011
