-- uses: placed_events, active_routes
WITH ranges AS (
    SELECT route_id, first(county ORDER BY objectid) AS county,
        min(list_min([v.m FOR v IN shape IF isfinite(v.m)])) AS min_m,
        max(list_max([v.m FOR v IN shape IF isfinite(v.m)])) AS max_m
    FROM active_routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING min_m IS NOT NULL
), steps AS (
    SELECT county, layer, route_id, unnest([1, -1]) AS step,
        least(greatest(unnest([from_measure, to_measure]), min_m), max_m) AS spot
    FROM placed_events JOIN ranges USING (route_id)
), stretches AS (
    SELECT county, layer, sum(step) OVER along AS depth, lead(spot) OVER along - spot AS miles
    FROM steps WINDOW along AS (PARTITION BY layer, route_id ORDER BY spot)
), counties AS (
    SELECT * FROM (SELECT county, sum(max_m - min_m) AS route_miles FROM ranges GROUP BY county),
        (SELECT DISTINCT layer FROM route_event)
)
SELECT c.county, c.layer, route_miles,
    coalesce(sum(miles) FILTER (depth > 0), 0) AS covered_miles,
    coalesce(sum(miles) FILTER (depth > 1), 0) AS doubled_miles
FROM counties AS c LEFT JOIN stretches AS s
    ON c.county IS NOT DISTINCT FROM s.county AND c.layer = s.layer
GROUP BY ALL
