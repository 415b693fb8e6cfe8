SELECT DISTINCT ON (edit_id) *,
    edit_op <> 'delete' AND coalesce(from_date <= '2015-01-01', true)
        AND coalesce(to_date >= '2015-01-01', true) AS is_live
FROM milepoint_edit
