SELECT *, coalesce(string_split(owned_by, '\')[2], owned_by) AS user_name FROM edit_job
