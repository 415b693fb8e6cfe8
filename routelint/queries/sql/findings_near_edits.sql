-- uses: catalogue_findings, area_of_interest
SELECT * FROM catalogue_findings SEMI JOIN area_of_interest USING (origin_table, objectid)
WHERE rule_id <> 'E4'
UNION ALL
SELECT * FROM catalogue_findings
WHERE rule_id = 'E4'
    AND route_id IN (SELECT route_id FROM area_of_interest WHERE origin_table = 'milepoint')
