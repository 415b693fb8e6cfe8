-- uses: snapshot_routes
SELECT objectid, route_id, dot_id, county_order, direction, roadway_type, from_date, to_date,
    edited_by, coalesce(len(shape), 0)::INT AS vertex_count, edit_id
FROM snapshot_routes
