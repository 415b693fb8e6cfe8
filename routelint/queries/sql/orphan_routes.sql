-- uses: touching_routes
SELECT objectid, route_id, roadway_type
FROM active_routes SEMI JOIN route_segments USING (objectid)
    ANTI JOIN touching_routes USING (objectid)
