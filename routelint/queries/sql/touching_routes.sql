-- uses: active_routes, distances_to_routes
SELECT objectid, route_objectid AS other_objectid
FROM distances_to_routes SEMI JOIN active_routes USING (objectid)
WHERE origin_table = 'milepoint' AND objectid <> route_objectid AND distance_m <= 0.0011
