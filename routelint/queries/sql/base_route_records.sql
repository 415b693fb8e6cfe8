SELECT * FROM review_record WHERE origin_table = 'milepoint' AND version_name = 'ELRS.Lockroot'
