-- uses: checked_events, eligible_routes
SELECT layer, objectid, route_id
FROM checked_events ANTI JOIN eligible_routes USING (layer, route_id)
