-- Rules A0 to A20 on every route (with a null edit_id) and every edit, whatever their dates.
-- uses: distinct_edits
WITH judged AS (
    SELECT *,
        roadway_type IN (1, 2) AS minor,
        coalesce(length(signing) > 0, false) AS has_signing,
        coalesce(length(route_number) > 0, false) AS has_number,
        coalesce(length(route_suffix) > 0, false) AS has_suffix,
        coalesce(roadway_feature <> 0, false) AS has_feature
    FROM (FROM milepoint UNION ALL BY NAME FROM distinct_edits)
)
SELECT edit_id, objectid, unnest(list_distinct([
    CASE WHEN roadway_type IS NULL OR roadway_type NOT IN (1, 2, 3, 5) THEN 'A0' END,
    CASE WHEN NOT regexp_full_match(coalesce(route_id, ''), '[0-9]{9}') THEN 'A1' END,
    CASE WHEN NOT regexp_full_match(coalesce(dot_id, ''), '[0-9]{6}') THEN 'A2' END,
    CASE WHEN NOT regexp_full_match(coalesce(county_order, ''), '[0-9]{2}') THEN 'A3' END,
    CASE WHEN county_order = '00' THEN 'A4' END,
    CASE WHEN regexp_full_match(county_order, '29|[3-9][0-9]') THEN 'A5' END,
    CASE WHEN minor AND has_signing THEN 'A6' END,
    CASE WHEN minor AND has_number THEN 'A7' END,
    CASE WHEN minor AND has_suffix THEN 'A8' END,
    CASE WHEN minor AND route_qualifier IS DISTINCT FROM 10 THEN 'A9' END,
    CASE WHEN minor AND parkway_flag = 'T' THEN 'A10' END,
    CASE WHEN minor AND has_feature THEN 'A11' END,
    CASE WHEN roadway_type = 3 AND NOT has_number THEN 'A12' END,
    CASE WHEN roadway_type = 3 AND has_feature THEN 'A13' END,
    CASE WHEN roadway_type = 3 AND NOT has_signing
        AND NOT regexp_full_match(coalesce(route_number, ''), '9[0-9][0-9]') THEN 'A14' END,
    CASE WHEN roadway_type = 5 AND has_signing THEN 'A15' END,
    CASE WHEN roadway_type = 5 AND has_number THEN 'A16' END,
    CASE WHEN roadway_type = 5 AND has_suffix THEN 'A17' END,
    CASE WHEN roadway_type = 5 AND route_qualifier IS DISTINCT FROM 10 THEN 'A18' END,
    CASE WHEN roadway_type = 5 AND parkway_flag = 'T' THEN 'A19' END,
    CASE WHEN roadway_type = 5 AND NOT has_feature THEN 'A20' END
])) AS rule_id
FROM judged
