-- Two driver-log addresses per distinct run, split into bucket and object key.
WITH r AS (SELECT DISTINCT job_run_id, application_id, log_uri FROM job_runs),
t AS (SELECT application_id, job_run_id, log_uri, 0 AS log_order, 'stderr' AS log_type FROM r
      UNION ALL
      SELECT application_id, job_run_id, log_uri, 1 AS log_order, 'stdout' AS log_type FROM r),
u AS (SELECT application_id, job_run_id, log_order, log_type,
             CASE WHEN suffix(log_uri, '/') THEN log_uri ELSE log_uri || '/' END || 'applications/' || application_id
                 || '/jobs/' || job_run_id || '/SPARK_DRIVER/' || log_type || '.gz' AS uri
      FROM t)
SELECT application_id, job_run_id, CAST(log_order AS INTEGER) AS log_order, log_type, uri,
       split_part(uri, '/', 3) AS bucket,
       substr(uri, length(split_part(uri, '/', 1)) + length(split_part(uri, '/', 2)) + length(split_part(uri, '/', 3)) + 4) AS object_key
FROM u
