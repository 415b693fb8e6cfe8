-- uses: attribute_violations, base_route_records
WITH live AS (
    SELECT rule_id, orig_objectid AS objectid, count(*) FILTER (review_status = 'open') AS opened
    FROM base_route_records
    WHERE review_status IN ('open', 'exception') AND regexp_full_match(rule_id, 'A(1?[0-9]|20)')
    GROUP BY ALL
)
SELECT rule_id, objectid AS orig_objectid,
    CASE WHEN opened IS NULL THEN 'insert' WHEN found.objectid IS NULL THEN 'close' ELSE 'keep' END
        AS merge_action,
    coalesce(opened, 0) AS open_records
FROM attribute_violations AS found FULL JOIN live USING (rule_id, objectid)
WHERE found.objectid IS NOT NULL OR opened > 0
