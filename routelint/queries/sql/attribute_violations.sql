-- uses: active_routes, broken_attribute_rules
SELECT objectid, rule_id, route_id, roadway_type
FROM active_routes JOIN broken_attribute_rules AS broken USING (objectid)
WHERE broken.edit_id IS NULL
