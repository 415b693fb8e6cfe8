-- uses: attribute_violations
SELECT objectid, rule_id, route_id FROM attribute_violations WHERE rule_id[2:]::INT <= 5
