-- uses: yearly_repeated_direction_routes
SELECT * EXCLUDE (as_of_year) FROM yearly_repeated_direction_routes WHERE as_of_year = 2015
