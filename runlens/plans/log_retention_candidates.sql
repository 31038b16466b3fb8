-- Run log object versions older than 30 days before 2025-06-01 whose run has a terminal status.
WITH p AS (SELECT DISTINCT * FROM run_polls),
t AS (SELECT application_id, job_run_id, state,
             row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')),
o AS (SELECT bucket, object_key, version_id, size_bytes, last_modified,
             regexp_extract(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/', 1) AS application_id,
             regexp_extract(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/', 2) AS job_run_id
      FROM store_objects
      WHERE regexp_matches(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/')
        AND last_modified < TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 30 DAY)
SELECT o.bucket, o.object_key, o.version_id, o.size_bytes, o.last_modified, o.job_run_id, t.state AS status
FROM o JOIN t ON t.application_id = o.application_id AND t.job_run_id = o.job_run_id AND t.rn = 1
