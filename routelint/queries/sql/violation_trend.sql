-- uses: broken_attribute_rules, yearly_county_order_violations, yearly_repeated_direction_routes
WITH found AS (
    SELECT as_of_year, rule_id
    FROM yearly_routes JOIN broken_attribute_rules USING (objectid) WHERE edit_id IS NULL
    UNION ALL SELECT as_of_year, rule_id FROM yearly_county_order_violations
    UNION ALL SELECT as_of_year, 'G4' FROM yearly_repeated_direction_routes
)
SELECT as_of_year, rule_id, count(*) AS findings,
    (SELECT count(*) FROM yearly_routes WHERE as_of_year = found.as_of_year) AS active_routes
FROM found GROUP BY as_of_year, rule_id
