-- Routes and centerlines together. is_checked marks those that the geometry rules apply to.
SELECT *,
    coalesce(from_date <= '2015-01-01', true) AND coalesce(to_date >= '2015-01-01', true)
        AS is_active,
    is_active OR origin_table = 'centerline' AS is_checked
FROM (
    SELECT 'milepoint' AS origin_table, objectid, route_id, from_date, to_date, shape
    FROM milepoint
    UNION ALL
    SELECT 'centerline', objectid, NULL, from_date, to_date, list_transform(shape, lambda v:
        {'path_no': v.path_no, 'x': v.x, 'y': v.y, 'm': NULL::DOUBLE, 'seg_type': v.seg_type})
    FROM centerline
)
