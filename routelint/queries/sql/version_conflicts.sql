-- uses: version_states
SELECT objectid, count(*) AS version_count,
    count(DISTINCT CASE WHEN edit_op = 'delete' THEN '' ELSE (
        route_id, dot_id, county_order, county, direction, roadway_type, signing, route_number,
        route_suffix, route_qualifier, parkway_flag, roadway_feature, from_date, to_date, shape
    )::TEXT END) AS state_count,
    CASE WHEN bool_or(edit_op = 'delete') THEN 'delete' ELSE 'update' END AS conflict_kind,
    arg_max(version_name, edit_id) AS latest_version
FROM version_states GROUP BY objectid HAVING state_count > 1
