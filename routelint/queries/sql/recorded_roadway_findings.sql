-- The attribute and network stages of the default job on all routes. Their titles are free text.
-- uses: roadway_findings, edited_routes, default_session
SELECT stage, rule_id, 'milepoint' AS origin_table, objectid AS orig_objectid, route_id,
    session_name, version_name,
    NOT list_contains(recorded, (rule_id, 'milepoint', objectid)) AS is_new,
    objectid IN (SELECT objectid FROM edited_routes) AS is_edited
FROM roadway_findings, default_session
