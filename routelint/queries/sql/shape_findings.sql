-- uses: invalid_geometries, multipart_centerlines, duplicate_vertices, non_linear_segments
-- uses: closed_paths, cutbacks, short_routes, non_monotonic_measures
SELECT 'V1' AS rule_id, origin_table, objectid FROM invalid_geometries
UNION SELECT 'V2', 'centerline', objectid FROM multipart_centerlines
UNION SELECT 'V3', origin_table, objectid FROM duplicate_vertices
UNION SELECT 'V4', 'milepoint', objectid FROM non_linear_segments
UNION SELECT 'V5', 'milepoint', objectid FROM closed_paths
UNION SELECT 'V6', 'milepoint', objectid FROM cutbacks
UNION SELECT 'V7', 'milepoint', objectid FROM short_routes
UNION SELECT 'V8', 'milepoint', objectid FROM non_monotonic_measures
