-- uses: route_attributes
SELECT dot_id, county_order, count(DISTINCT signature) AS signature_count, count(*) AS route_count
FROM route_attributes GROUP BY ALL HAVING signature_count > 1
