SELECT record_id, version_name, rule_id, origin_table, orig_objectid, sessionid, review_status,
    count(*) OVER finding AS record_count, count(DISTINCT sessionid) OVER finding AS session_count
FROM review_record
WINDOW finding AS (PARTITION BY version_name, rule_id, origin_table, orig_objectid)
QUALIFY row_number() OVER (finding ORDER BY created_at, record_id) = 1
