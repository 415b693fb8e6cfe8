-- Pairs of centerlines, and pairs of active local roads, that share a stretch.
-- uses: shared_lengths, active_routes
WITH compared AS (
    SELECT * FROM shared_lengths
    WHERE origin_table = other_table AND (origin_table = 'centerline'
        OR objectid IN (SELECT objectid FROM active_routes WHERE roadway_type = 1))
)
SELECT a.origin_table, a.objectid, a.other_objectid, a.shared_m, b.length_m AS other_length_m,
    b.is_contained AS contains_other, NOT (a.is_contained OR b.is_contained) AS overlaps_other
FROM compared AS a JOIN compared AS b ON a.origin_table = b.origin_table
    AND a.objectid = b.other_objectid AND a.other_objectid = b.objectid
