-- uses: distinct_edits
SELECT * FROM distinct_edits
QUALIFY edit_id = max(edit_id) OVER (PARTITION BY version_name, objectid)
