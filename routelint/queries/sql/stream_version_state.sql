-- uses: distinct_edits
SELECT version_name, objectid, edit_id, edit_op = 'delete' AS is_deleted,
    route_id, direction, to_date, edited_date, count(*) OVER own AS edit_count
FROM distinct_edits WINDOW own AS (PARTITION BY version_name, objectid)
QUALIFY edit_id = max(edit_id) OVER own
