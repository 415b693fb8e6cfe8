-- uses: distinct_edits
WITH deciding AS (
    SELECT * FROM distinct_edits
    WHERE version_name IN (SELECT version_name FROM db_version WHERE approved)
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY objectid)
)
SELECT objectid, route_id, dot_id, county_order, direction, roadway_type, from_date, to_date,
    edited_by, coalesce(len(shape), 0)::INT AS vertex_count, edit_id
FROM (
    SELECT * FROM milepoint ANTI JOIN deciding USING (objectid)
    UNION ALL BY NAME SELECT * FROM deciding WHERE edit_op <> 'delete')
