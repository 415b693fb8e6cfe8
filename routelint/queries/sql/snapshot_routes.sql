-- uses: version_states
WITH own AS (
    SELECT * FROM version_states WHERE version_name = '"SVC\EDITOR4".HDS_GENERAL_EDITING_JOB_23004'
)
SELECT * FROM milepoint ANTI JOIN own USING (objectid)
UNION ALL BY NAME SELECT * FROM own WHERE edit_op <> 'delete'
