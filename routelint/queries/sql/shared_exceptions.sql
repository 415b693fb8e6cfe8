-- uses: shape_findings, base_route_records
SELECT f.objectid, f.rule_id, milepoint.route_id,
    min(record_id) AS exception_record_id, count(record_id) = 0 AS presented
FROM shape_findings AS f JOIN milepoint USING (objectid) LEFT JOIN base_route_records AS r
    ON r.rule_id = f.rule_id AND orig_objectid = f.objectid AND review_status = 'exception'
WHERE f.origin_table = 'milepoint' AND f.rule_id IN ('V1', 'V3', 'V4', 'V5', 'V6')
GROUP BY ALL
