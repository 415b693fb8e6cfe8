-- uses: checked_events, eligible_routes
SELECT layer, e.objectid, route_id, e.from_measure, e.to_measure,
    max(earlier.to_measure) AS covered_to
FROM checked_events AS e JOIN checked_events AS earlier USING (layer, route_id)
    SEMI JOIN eligible_routes USING (layer, route_id)
WHERE e.has_extent AND earlier.has_extent
    AND (earlier.from_measure, earlier.to_measure, earlier.objectid)
        < (e.from_measure, e.to_measure, e.objectid)
GROUP BY ALL HAVING covered_to - e.from_measure > 6.21369949494949e-7
