-- uses: checked_events, eligible_routes
SELECT layer, objectid, route_id, CASE
    WHEN NOT is_finite THEN 'missing'
    WHEN NOT has_extent THEN 'not_increasing'
    WHEN greatest(min_m - from_measure, to_measure - max_m) > 6.21369949494949e-7 THEN 'outside'
    END AS reason
FROM checked_events JOIN eligible_routes USING (layer, route_id)
WHERE reason IS NOT NULL
