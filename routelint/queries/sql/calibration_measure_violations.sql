SELECT objectid, route_id, NULL::DOUBLE AS measure, 'missing' AS reason
FROM calibration_point AS points WHERE points.measure IS NULL OR isnan(points.measure)
UNION ALL SELECT objectid, route_id, measure, 'negative' FROM calibration_point WHERE measure < 0
UNION ALL SELECT objectid, route_id, measure, 'too_large'
FROM calibration_point WHERE measure >= 100 AND NOT isnan(measure)
