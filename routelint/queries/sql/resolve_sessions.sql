SELECT DISTINCT ON (job_id) job_id, sessionid,
    'Session ' || sessionid || ' : ' || job_id AS session_name,
    CASE username WHEN owned_by THEN 'given' WHEN lower(owned_by) THEN 'lower'
        WHEN upper(owned_by) THEN 'upper' ELSE 'missing' END AS matched_as
FROM edit_job LEFT JOIN reviewer_session
    ON sessionname = job_id AND username IN (owned_by, lower(owned_by), upper(owned_by))
ORDER BY matched_as, sessionid DESC
