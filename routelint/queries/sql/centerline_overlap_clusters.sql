-- uses: line_relations
WITH RECURSIVE links AS (
    SELECT objectid, other_objectid FROM line_relations WHERE origin_table = 'centerline'
), reached (origin, objectid) AS (
    SELECT objectid, objectid FROM links
    UNION SELECT origin, other_objectid FROM reached JOIN links USING (objectid)
)
SELECT objectid, min(origin) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.objectid = reached.objectid) AS partner_count
FROM reached GROUP BY objectid
