-- uses: distances_to_routes
SELECT edit_id, route_objectid AS neighbour_objectid, version_name,
    milepoint.route_id AS neighbour_route_id
FROM distances_to_routes AS near JOIN distinct_edits AS edits ON near.objectid = edit_id
    JOIN milepoint ON milepoint.objectid = route_objectid
WHERE origin_table = 'milepoint_edit' AND distance_m <= 10 AND edits.objectid <> route_objectid
