-- uses: active_routes
SELECT objectid, route_id, dot_id, county_order,
    [signing, route_number, route_suffix, roadway_type::TEXT, route_qualifier::TEXT,
        roadway_feature::TEXT, parkway_flag] AS attributes,
    concat(signing, route_number, route_suffix, roadway_type, route_qualifier,
        roadway_feature, parkway_flag) AS signature
FROM active_routes
