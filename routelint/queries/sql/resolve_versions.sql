-- uses: job_users, base_version
WITH tries AS (
    SELECT job_id, unnest([1, 2, 3]) AS try_no,
        '"SVC\' || unnest([user_name, upper(user_name), lower(user_name)])
            || '".HDS_GENERAL_EDITING_JOB_' || job_id AS version_name
    FROM job_users
), options AS (
    SELECT job_id, try_no, version_name, 'edit' AS kind
    FROM tries SEMI JOIN db_version USING (version_name)
    UNION ALL SELECT job_id, 0, base_name, 'base'
    FROM edit_job JOIN base_version ON version_choice = 'base' AND base_name IS NOT NULL
    UNION ALL SELECT job_id, 4, NULL, 'missing' FROM edit_job
)
SELECT DISTINCT ON (job_id) job_id, version_name, kind AS version_kind FROM options ORDER BY try_no
