-- uses: placed_events
WITH marked AS (
    SELECT *, from_measure - max(to_measure) OVER (
            PARTITION BY layer, route_id, event_value ORDER BY from_measure, objectid
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 6.21369949494949e-7 AS after_gap
    FROM placed_events
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY layer, route_id, event_value ORDER BY from_measure, objectid) AS run_no
    FROM marked
)
SELECT layer, min(objectid) AS first_objectid, route_id, event_value,
    min(from_measure) AS from_measure, max(to_measure) AS to_measure, count(*) AS event_count
FROM numbered GROUP BY layer, route_id, event_value, run_no
