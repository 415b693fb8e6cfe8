-- uses: stream_edit_checks
SELECT edited_date::DATE AS edit_day, count(*) AS edit_count,
    count(*) FILTER (edit_id IN (SELECT edit_id FROM stream_edit_checks)) AS flagged_edits,
    count(*) FILTER (received_at > edited_date + INTERVAL 1 HOUR) AS late_edits
FROM distinct_edits GROUP BY edit_day
