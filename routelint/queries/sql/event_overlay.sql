-- uses: placed_events
WITH used AS (
    SELECT * FROM placed_events
    WHERE layer IN ('functional_class', 'municipality', 'maint_jurisdiction', 'owning_jurisdiction')
), stretches AS (
    SELECT route_id, since, lead(since) OVER (PARTITION BY route_id ORDER BY since) AS until
    FROM (SELECT DISTINCT route_id, unnest([from_measure, to_measure]) AS since FROM used)
), winners AS (
    SELECT route_id, since, until, layer, first(event_value ORDER BY objectid DESC) AS winner
    FROM stretches JOIN used USING (route_id)
    WHERE from_measure <= since AND until <= to_measure GROUP BY ALL
)
SELECT route_id, since AS from_measure, until AS to_measure,
    max(winner) FILTER (layer = 'functional_class') AS functional_class,
    max(winner) FILTER (layer = 'municipality') AS municipality,
    max(winner) FILTER (layer = 'maint_jurisdiction') AS maint_jurisdiction,
    max(winner) FILTER (layer = 'owning_jurisdiction') AS owning_jurisdiction
FROM winners GROUP BY ALL
