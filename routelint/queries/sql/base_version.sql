SELECT first(version_name ORDER BY version_name <> 'ELRS.Lockroot', version_name) AS base_name
FROM db_version WHERE version_name ILIKE '%lockroot%'
