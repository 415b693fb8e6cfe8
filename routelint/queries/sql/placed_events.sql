-- uses: active_events
SELECT * FROM active_events
WHERE route_id IS NOT NULL AND isfinite(from_measure) AND isfinite(to_measure)
    AND from_measure < to_measure
