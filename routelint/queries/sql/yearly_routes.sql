SELECT as_of_year::INT AS as_of_year, milepoint.*
FROM milepoint JOIN range(2008, 2016) AS years (as_of_year)
    ON coalesce(from_date <= make_date(as_of_year, 1, 1), true)
    AND coalesce(to_date >= make_date(as_of_year, 1, 1), true)
