-- uses: yearly_routes
WITH counted AS (
    SELECT as_of_year, objectid, route_id, dot_id, county_order, direction,
        count(*) OVER (PARTITION BY as_of_year, dot_id, county_order, direction)
            AS same_direction_count
    FROM yearly_routes
    WHERE dot_id IS NOT NULL AND county_order IS NOT NULL
)
SELECT * FROM counted
QUALIFY max(same_direction_count) OVER (PARTITION BY as_of_year, dot_id, county_order) > 1
