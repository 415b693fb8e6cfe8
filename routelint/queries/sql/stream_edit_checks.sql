-- uses: broken_attribute_rules
SELECT edit_id, rule_id, version_name, edits.objectid, route_id
FROM distinct_edits AS edits JOIN broken_attribute_rules USING (edit_id) WHERE is_live
