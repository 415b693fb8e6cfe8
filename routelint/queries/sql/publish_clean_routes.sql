-- uses: roadway_findings
SELECT objectid, routes.route_id,
    CASE WHEN count(rule_id) = 0 THEN 'published' ELSE 'quarantine' END AS destination,
    coalesce(string_agg(rule_id, ',' ORDER BY rule_id), '') AS rule_ids
FROM active_routes AS routes LEFT JOIN roadway_findings USING (objectid)
GROUP BY ALL
