-- uses: attribute_violations, county_order_violations
-- uses: odd_attribute_routes, repeated_direction_routes
SELECT 'attributes' AS stage, rule_id, objectid, route_id FROM attribute_violations
UNION ALL SELECT 'attributes', rule_id, objectid, route_id FROM county_order_violations
UNION ALL SELECT 'network', 'G2', objectid, route_id FROM odd_attribute_routes
UNION ALL SELECT 'network', 'G4', objectid, route_id FROM repeated_direction_routes
