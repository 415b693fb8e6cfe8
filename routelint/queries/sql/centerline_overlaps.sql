-- uses: line_relations
SELECT objectid, other_objectid, shared_m
FROM line_relations WHERE origin_table = 'centerline' AND overlaps_other
