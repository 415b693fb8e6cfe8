-- uses: route_attributes
WITH usual AS (
    SELECT dot_id, attributes FROM route_attributes GROUP BY dot_id, attributes
    QUALIFY row_number() OVER (PARTITION BY dot_id ORDER BY count(*) DESC, min(objectid)) = 1
), compared AS (
    SELECT objectid,
        unnest(['signing', 'route_number', 'route_suffix', 'roadway_type', 'route_qualifier',
            'roadway_feature', 'parkway_flag']) AS field_name,
        dot_id, unnest(own.attributes) AS found_value, unnest(usual.attributes) AS usual_value
    FROM route_attributes AS own JOIN usual USING (dot_id)
)
SELECT * FROM compared WHERE found_value IS DISTINCT FROM usual_value
