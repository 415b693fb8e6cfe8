-- uses: resolve_sessions, resolve_versions, version_states
-- uses: attribute_violations, stream_edit_checks
WITH jobs AS (
    SELECT *
    FROM job_users JOIN resolve_sessions USING (job_id) JOIN resolve_versions USING (job_id)
    WHERE session_name IS NOT NULL AND version_name IS NOT NULL
), networks AS (
    SELECT job_id, objectid, route_id, edited_by, edited_date, NULL AS edit_id, true AS is_live
    FROM jobs, active_routes
    UNION ALL
    SELECT job_id, objectid, route_id, edited_by, edited_date, edit_id, is_live
    FROM jobs JOIN version_states USING (version_name) WHERE version_kind = 'edit'
), seen AS (
    SELECT DISTINCT ON (job_id, objectid) * FROM networks ORDER BY edit_id NULLS LAST
)
SELECT job_id, rule_id, seen.objectid AS orig_objectid, route_id, session_name, version_name
FROM seen JOIN jobs USING (job_id) JOIN broken_attribute_rules AS broken
    ON broken.objectid = seen.objectid AND broken.edit_id IS NOT DISTINCT FROM seen.edit_id
WHERE is_live AND edited_date >= started_date
    AND edited_by IN (upper(user_name), lower(user_name) || '@SVC')
