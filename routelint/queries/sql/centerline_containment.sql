-- uses: line_relations
SELECT objectid, other_objectid, other_length_m
FROM line_relations WHERE origin_table = 'centerline' AND contains_other
