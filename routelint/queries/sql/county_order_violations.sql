-- uses: yearly_county_order_violations
SELECT * EXCLUDE (as_of_year) FROM yearly_county_order_violations WHERE as_of_year = 2015
