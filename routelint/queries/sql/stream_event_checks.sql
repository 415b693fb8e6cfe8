-- uses: event_orphans, event_invalid_measures
SELECT * FROM event_invalid_measures UNION ALL SELECT *, 'orphan' FROM event_orphans
