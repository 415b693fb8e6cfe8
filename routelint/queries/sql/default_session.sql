-- The default job's session and base version, and the findings already recorded under both.
-- uses: base_version
WITH matched AS (
    SELECT sessionid,
        list_position(['SVC\Editor4', 'svc\editor4', 'SVC\EDITOR4'], username) AS try_no
    FROM reviewer_session WHERE sessionname = '23004' AND try_no IS NOT NULL
    ORDER BY try_no, sessionid DESC LIMIT 1
)
SELECT 'Session ' || sessionid || ' : 23004' AS session_name, base_name AS version_name,
    array(SELECT (rule_id, origin_table, orig_objectid) FROM review_record AS r
        WHERE r.sessionid = matched.sessionid AND r.version_name = base_name) AS recorded
FROM matched JOIN base_version ON base_name IS NOT NULL
