-- Driver and executor log objects and bytes per run (all versions), from the object keys.
WITH o AS (SELECT regexp_extract(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/', 1) AS application_id,
                  regexp_extract(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/', 2) AS job_run_id,
                  regexp_extract(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/', 3) AS kind,
                  regexp_extract(object_key, '/SPARK_EXECUTOR/([^/]+)/', 1) AS executor,
                  size_bytes
           FROM store_objects
           WHERE regexp_matches(object_key, '/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/'))
SELECT application_id, job_run_id,
       count(*) FILTER (WHERE kind = 'SPARK_DRIVER') AS driver_objects,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE kind = 'SPARK_DRIVER'), 0) AS BIGINT) AS driver_bytes,
       count(*) FILTER (WHERE kind = 'SPARK_EXECUTOR') AS executor_objects,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE kind = 'SPARK_EXECUTOR'), 0) AS BIGINT) AS executor_bytes,
       count(DISTINCT executor) FILTER (WHERE kind = 'SPARK_EXECUTOR' AND executor <> '') AS executors
FROM o GROUP BY 1, 2
