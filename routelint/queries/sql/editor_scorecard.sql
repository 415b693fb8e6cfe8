-- uses: attribute_violations
WITH found AS (
    SELECT upper(split_part(edited_by, '@', 1)) AS editor, objectid, rule_id,
        count(rule_id) OVER (PARTITION BY editor, rule_id) AS hits
    FROM active_routes LEFT JOIN attribute_violations USING (objectid)
    WHERE edited_by IS NOT NULL
)
SELECT editor,
    count(DISTINCT objectid) AS routes,
    count(DISTINCT objectid) FILTER (rule_id IS NOT NULL) AS flagged_routes,
    count(rule_id) AS findings,
    flagged_routes / routes AS flagged_share,
    first(rule_id ORDER BY hits DESC, rule_id) AS top_rule_id
FROM found GROUP BY editor
