SELECT min(record_id) AS record_id, sessionid, version_name, rule_id, origin_table, orig_objectid,
    min(created_at) AS first_created_at, count(*) - 1 AS suppressed
FROM review_record GROUP BY ALL
