-- uses: active_routes, route_segments
SELECT objectid, route_id, dot_id, county_order, direction,
    coalesce(len(shape), 0)::INT AS vertex_count,
    (SELECT coalesce(sum(s.length_m), 0) FROM route_segments AS s WHERE s.objectid = r.objectid)
        AS length_m,
    list_min([v.m FOR v IN shape IF isfinite(v.m)]) AS min_m,
    list_max([v.m FOR v IN shape IF isfinite(v.m)]) AS max_m
FROM active_routes AS r
