-- uses: edited_routes_per_job, distances_to_routes
WITH scope AS (
    SELECT job_id, objectid, true AS is_edited FROM edited_routes_per_job
    UNION ALL
    SELECT job_id, near.objectid, false
    FROM edited_routes_per_job AS edited
        JOIN distances_to_routes AS near ON route_objectid = edited.objectid
    WHERE origin_table = 'milepoint' AND distance_m <= 10
        AND near.objectid IN (SELECT objectid FROM active_routes)
)
SELECT job_id, count(*) FILTER (is_edited) AS edited_routes, count(DISTINCT objectid) AS area_routes
FROM edit_job LEFT JOIN scope USING (job_id) GROUP BY job_id
