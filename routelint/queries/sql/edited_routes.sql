-- uses: active_routes
SELECT * FROM active_routes
WHERE edited_date >= '2014-01-01' AND edited_by IN ('EDITOR4', 'editor4@SVC')
