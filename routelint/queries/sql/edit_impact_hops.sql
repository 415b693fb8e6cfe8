-- uses: touching_routes, edited_routes
WITH RECURSIVE reached (objectid, hops, source_objectid) USING KEY (objectid) AS (
    SELECT objectid, 0, objectid FROM edited_routes
    UNION ALL
    SELECT other_objectid, min(hops) + 1, min(source_objectid)
    FROM reached JOIN touching_routes USING (objectid)
    WHERE other_objectid NOT IN (SELECT objectid FROM recurring.reached) GROUP BY other_objectid
)
SELECT * FROM reached
