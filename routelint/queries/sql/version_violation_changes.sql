-- uses: version_states, attribute_violations, stream_edit_checks
WITH sides AS (
    SELECT version_name, objectid, rule_id, 'resolved' AS side, edit_id
    FROM version_states JOIN attribute_violations USING (objectid)
    UNION ALL
    SELECT version_name, objectid, rule_id, 'introduced', edit_id
    FROM stream_edit_checks SEMI JOIN version_states USING (edit_id)
)
SELECT version_name, objectid, rule_id, min(side) AS outcome, edit_id
FROM sides GROUP BY ALL HAVING count(*) = 1
