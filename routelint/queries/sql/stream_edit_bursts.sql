-- uses: distinct_edits
WITH marked AS (
    SELECT *, edited_date - INTERVAL 30 MINUTE
        > lag(edited_date) OVER (PARTITION BY version_name ORDER BY edited_date) AS after_pause
    FROM distinct_edits
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY version_name ORDER BY edited_date) AS burst_no
    FROM marked
)
SELECT version_name, min(edited_date) AS first_edit, max(edited_date) AS last_edit,
    count(*) AS edit_count, count(DISTINCT objectid) AS feature_count
FROM numbered GROUP BY version_name, burst_no
