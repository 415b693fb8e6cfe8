-- uses: shared_lengths, active_routes
SELECT objectid, route_id FROM active_routes
WHERE objectid NOT IN (
    SELECT other_objectid FROM shared_lengths
    WHERE origin_table = 'centerline' AND other_table = 'milepoint' AND is_active AND is_contained)
