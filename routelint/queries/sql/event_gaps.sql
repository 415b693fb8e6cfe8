-- A gap starts at the route's start or at an event's end, and lasts until some event begins.
-- uses: checked_events, eligible_routes
WITH covering AS (
    SELECT * FROM checked_events WHERE has_extent
), starts AS (
    SELECT layer, route_id, min_m AS since FROM eligible_routes
    UNION SELECT layer, route_id, to_measure FROM covering
), gaps AS (
    SELECT r.layer, r.route_id, route_objectid, since, least(min(e.from_measure), max_m) AS until
    FROM starts JOIN eligible_routes AS r USING (layer, route_id)
        LEFT JOIN covering AS e
        ON e.layer = r.layer AND e.route_id = r.route_id AND e.to_measure > since
    WHERE is_standard AND since >= min_m
    GROUP BY r.layer, r.route_id, route_objectid, since, max_m
)
SELECT layer, route_id,
    (row_number() OVER (PARTITION BY layer, route_id ORDER BY since))::INT AS gap_no,
    since AS from_measure, until AS to_measure, route_objectid AS objectid
FROM gaps WHERE until - since > 6.21369949494949e-7
