WITH RECURSIVE walks (version_name, ancestor, parent) AS (
    SELECT version_name, version_name, parent_name FROM db_version
    UNION
    SELECT walks.version_name, parent, parent_name
    FROM walks JOIN db_version ON db_version.version_name = parent
), summed AS (
    SELECT version_name, count(*) AS steps, bool_or(parent IS NULL) AS is_rooted,
        max(ancestor) FILTER (parent IS NULL OR parent NOT IN (SELECT version_name FROM db_version))
            AS root_name,
        sum((SELECT count(DISTINCT edit_id) FROM milepoint_edit AS e
            WHERE e.version_name = ancestor)) AS edits
    FROM walks GROUP BY version_name
)
SELECT version_name,
    CASE WHEN is_rooted THEN 'rooted' WHEN root_name IS NULL THEN 'cyclic' ELSE 'broken' END
        AS lineage_state,
    root_name,
    CASE WHEN root_name IS NOT NULL THEN steps - 1 END::INT AS depth,
    CASE WHEN root_name IS NOT NULL THEN edits END::BIGINT AS pending_edits
FROM summed
