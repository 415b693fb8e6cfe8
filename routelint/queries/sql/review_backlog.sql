SELECT origin_table, rule_id,
    count(*) FILTER (NOT is_closed) AS open_records,
    count(*) FILTER (review_status = 'fixed') AS fixed_records,
    count(*) FILTER (review_status = 'exception') AS exception_records,
    min(created_at) FILTER (NOT is_closed) AS oldest_open,
    median((epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9)
        FILTER (is_closed AND closed_at >= created_at) AS median_close_hours
FROM (SELECT *, (review_status IN ('fixed', 'exception')) IS TRUE AS is_closed FROM review_record)
GROUP BY ALL
