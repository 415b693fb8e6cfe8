-- uses: findings_in_extent, roadway_findings
WITH found AS (
    SELECT origin_table, rule_id, route_id FROM findings_in_extent
    UNION ALL SELECT 'milepoint', rule_id, route_id FROM roadway_findings
)
SELECT coalesce(found.origin_table, 'ALL') AS origin_table,
    coalesce(found.rule_id, 'ALL') AS rule_id,
    count(*) AS findings, count(DISTINCT route_id) AS routes
FROM found GROUP BY ROLLUP (found.origin_table, found.rule_id)
