WITH slices AS (
    SELECT objectid, route_id, from_date, to_date,
        coalesce(from_date, '-infinity') AS starts, coalesce(to_date, 'infinity') AS ends
    FROM milepoint WHERE route_id IS NOT NULL AND starts <= ends
)
SELECT s.objectid, route_id, p.objectid AS previous_objectid,
    IF(s.starts > p.ends, 'gap', 'overlap') AS break_kind,
    IF(s.starts > p.ends, p.to_date, s.from_date) AS break_from,
    IF(s.starts > p.ends, s.from_date, nullif(least(s.ends, p.ends), 'infinity')) AS break_to
FROM slices AS s JOIN slices AS p USING (route_id)
WHERE (p.starts, p.ends, p.objectid) < (s.starts, s.ends, s.objectid)
QUALIFY row_number() OVER (PARTITION BY s.objectid ORDER BY p.ends DESC, p.objectid) = 1
    AND s.starts <> p.ends
