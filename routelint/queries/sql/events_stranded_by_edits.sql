-- uses: checked_events, event_orphans, event_invalid_measures, version_states
WITH touched AS (
    SELECT version_name, route_id FROM version_states
    UNION SELECT version_name, m.route_id FROM version_states JOIN milepoint AS m USING (objectid)
), networks AS (
    SELECT * FROM touched JOIN milepoint USING (route_id)
        ANTI JOIN version_states USING (version_name, objectid)
    UNION ALL BY NAME SELECT * FROM version_states WHERE edit_op <> 'delete'
), carriers AS (
    SELECT version_name, route_id, direction, [v.m FOR v IN shape IF isfinite(v.m)] AS measures
    FROM networks
    WHERE coalesce(from_date <= '2015-01-01', true) AND coalesce(to_date >= '2015-01-01', true)
), sound AS (
    SELECT * FROM checked_events
        ANTI JOIN event_orphans USING (layer, objectid)
        ANTI JOIN event_invalid_measures USING (layer, objectid)
        JOIN touched USING (route_id)
), paired AS (
    SELECT e.*, measures, c.route_id IS NOT NULL AND CASE
        WHEN layer IN ('lanes_p', 'width_r') THEN direction IN ('0', '2')
        WHEN layer IN ('lanes_r', 'width_p') THEN direction IN ('0', '1')
        ELSE true END AS is_eligible
    FROM sound AS e LEFT JOIN carriers AS c USING (version_name, route_id)
)
SELECT version_name, layer, objectid, route_id, from_measure, to_measure, CASE
    WHEN count(*) FILTER (is_eligible) = 0 THEN 'orphan'
    WHEN greatest(
        min(list_min(measures)) FILTER (is_eligible) - from_measure,
        to_measure - max(list_max(measures)) FILTER (is_eligible)
    ) > 6.21369949494949e-7 THEN 'outside'
    END AS reason
FROM paired GROUP BY version_name, layer, objectid, route_id, from_measure, to_measure
HAVING reason IS NOT NULL
