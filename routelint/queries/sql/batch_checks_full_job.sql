-- uses: findings_in_extent, default_session
SELECT rule_id, origin_table, objectid AS orig_objectid, route_id, check_title, severity,
    session_name, version_name,
    NOT list_contains(recorded, (rule_id, origin_table, objectid)) AS is_new
FROM findings_in_extent, default_session
