-- The Spark application (type exactly 'Spark') listed first.
SELECT application_id, name, list_position FROM applications WHERE app_type = 'Spark'
ORDER BY list_position, application_id LIMIT 1
