WITH dated AS (
    SELECT 'calibration_point' AS origin_table, 'B1' AS start_rule, 'B2' AS end_rule,
        objectid, route_id, from_date, to_date
    FROM calibration_point
    UNION ALL SELECT 'milepoint', 'B4', 'B5', objectid, route_id, from_date, to_date FROM milepoint
)
SELECT origin_table, objectid, start_rule AS rule_id, route_id, from_date, to_date FROM dated
WHERE from_date IS NULL OR from_date < '2007-01-01' OR from_date > to_date
    OR from_date > '2015-01-01'
UNION ALL
SELECT origin_table, objectid, end_rule, route_id, from_date, to_date FROM dated
WHERE to_date < '2007-01-01' OR to_date < from_date OR to_date > '2015-01-01'
