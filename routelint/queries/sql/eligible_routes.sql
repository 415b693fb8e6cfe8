-- uses: active_routes
WITH layers AS (
    SELECT unnest(['functional_class', 'municipality', 'maint_jurisdiction', 'owning_jurisdiction',
        'lanes_p', 'lanes_r', 'width_p', 'width_r']) AS layer, true AS is_standard
    UNION SELECT layer, false FROM route_event
)
SELECT layer, route_id, bool_or(is_standard) AS is_standard, min(objectid) AS route_objectid,
    min(list_min([v.m FOR v IN shape IF isfinite(v.m)])) AS min_m,
    max(list_max([v.m FOR v IN shape IF isfinite(v.m)])) AS max_m
FROM active_routes JOIN layers ON CASE
    WHEN layer IN ('lanes_p', 'width_r') THEN direction IN ('0', '2')
    WHEN layer IN ('lanes_r', 'width_p') THEN direction IN ('0', '1')
    ELSE true END
WHERE route_id IS NOT NULL GROUP BY layer, route_id
