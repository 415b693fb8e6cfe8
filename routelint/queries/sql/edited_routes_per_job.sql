-- uses: job_users, active_routes
SELECT job_id, objectid, route_id, edited_date
FROM job_users JOIN active_routes
    ON edited_date >= started_date AND edited_by IN (upper(user_name), lower(user_name) || '@SVC')
