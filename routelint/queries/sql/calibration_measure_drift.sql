-- uses: point_offsets
SELECT objectid, route_id, measure, min(abs(m1 + t * (m2 - m1) - measure)) * 1609.344 AS drift_m
FROM point_offsets
WHERE away <= 0.0011 AND length_m > 0 AND isfinite(m1) AND isfinite(m2) AND isfinite(measure)
GROUP BY objectid, route_id, measure HAVING drift_m > 2
