WITH coded AS (
    SELECT objectid,
        unnest(['county', 'direction', 'roadway_type', 'signing', 'route_suffix',
            'route_qualifier', 'parkway_flag', 'roadway_feature']) AS field_name,
        unnest([county, direction, roadway_type::TEXT, signing, route_suffix,
            route_qualifier::TEXT, parkway_flag, roadway_feature::TEXT]) AS found_value,
        route_id
    FROM milepoint
)
SELECT coded.*
FROM coded JOIN (SELECT field_name, list(code) AS codes FROM domain_value GROUP BY ALL)
    USING (field_name)
WHERE NOT list_contains(codes, found_value)
