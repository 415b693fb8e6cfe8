SELECT * FROM route_event
WHERE coalesce(from_date <= '2015-01-01', true) AND coalesce(to_date >= '2015-01-01', true)
