-- uses: inconsistent_attribute_groups
SELECT objectid, route_id, dot_id, county_order
FROM route_attributes SEMI JOIN inconsistent_attribute_groups USING (dot_id)
QUALIFY count(*) OVER (PARTITION BY attributes) = 1
