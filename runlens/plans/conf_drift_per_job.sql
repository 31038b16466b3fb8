-- Runs whose option string differs from the previous run of the same job name.
WITH r AS (SELECT DISTINCT job_run_id, job_name, submitted_at, spark_conf FROM job_runs),
p AS (SELECT *, lag(spark_conf) OVER w AS previous_conf, lag(job_run_id) OVER w AS prev_id
      FROM r WINDOW w AS (PARTITION BY job_name ORDER BY submitted_at, job_run_id))
SELECT job_name, job_run_id, submitted_at, previous_conf, spark_conf
FROM p WHERE prev_id IS NOT NULL AND previous_conf IS DISTINCT FROM spark_conf
