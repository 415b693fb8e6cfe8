-- uses: yearly_routes
WITH numbered AS (
    SELECT *, TRY_CAST(regexp_extract(county_order, '[+-]?[0-9]+') AS INT) AS order_no
    FROM yearly_routes
    WHERE regexp_full_match(county_order, '[[:space:]]*[+-]?[0-9]{1,9}[[:space:]]*')
), grouped AS (
    SELECT *,
        count(*) OVER own AS routes,
        min(objectid) OVER own AS first_objectid,
        list(coalesce(direction, '')) OVER own AS directions,
        count(DISTINCT order_no) OVER (PARTITION BY as_of_year, dot_id) AS orders,
        max(order_no) OVER (PARTITION BY as_of_year, dot_id ORDER BY order_no
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS order_before
    FROM numbered
    WINDOW own AS (PARTITION BY as_of_year, dot_id, order_no)
), judged AS (
    SELECT *, objectid = first_objectid OR NOT (list_has_all(directions, ['1', '2'])
        OR list_has_all(directions, ['0', '3']) AND NOT list_contains(directions, '1')) AS speaks
    FROM grouped
)
SELECT as_of_year, objectid, unnest(list_distinct([
    CASE WHEN routes > 2 THEN 'C3' END,
    CASE WHEN speaks AND orders = 1 AND order_no <> 1 THEN 'C4' END,
    CASE WHEN speaks AND order_no - order_before > 1 THEN 'C5' END
])) AS rule_id, route_id, dot_id, order_no
FROM judged
