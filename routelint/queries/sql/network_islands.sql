-- uses: touching_routes
WITH RECURSIVE labelled (objectid, component_id) USING KEY (objectid) AS (
    SELECT DISTINCT objectid, objectid FROM route_segments
    UNION ALL
    SELECT other_objectid, min(fresh.component_id)
    FROM labelled AS fresh JOIN touching_routes USING (objectid)
        JOIN recurring.labelled AS held ON held.objectid = other_objectid
    WHERE fresh.component_id < held.component_id GROUP BY other_objectid
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_routes FROM labelled
