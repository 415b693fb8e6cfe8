SELECT layer, route_id,
    (sum(count(*)) OVER (PARTITION BY layer))::BIGINT AS layer_events, count(*) AS event_estimate
FROM route_event WHERE route_id IS NOT NULL GROUP BY layer, route_id
QUALIFY event_estimate * 1000 >= layer_events
