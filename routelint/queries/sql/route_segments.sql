-- uses: line_segments
SELECT * FROM line_segments WHERE on_active_route
