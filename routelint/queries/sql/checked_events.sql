SELECT *,
    coalesce(isfinite(from_measure) AND isfinite(to_measure), false) AS is_finite,
    is_finite AND from_measure < to_measure AS has_extent
FROM route_event
WHERE CASE WHEN layer IN ('width_p', 'width_r') THEN to_date IS NULL
    ELSE coalesce(from_date <= '2015-01-01', true) AND coalesce(to_date >= '2015-01-01', true) END
