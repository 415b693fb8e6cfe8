-- uses: post_approved_edits
SELECT dot_id, county_order, direction, count(*) AS route_count, min(objectid) AS first_objectid
FROM post_approved_edits
WHERE coalesce(from_date <= '2015-01-01', true) AND coalesce(to_date >= '2015-01-01', true)
GROUP BY ALL HAVING count(*) > 1
