-- Per workflow and submission day: runs, finished runs, run-hours and run-hours weighted by requested executor cores and memory.
WITH p AS (SELECT DISTINCT poll_id, job_run_id, observed_at, state FROM run_polls),
t AS (SELECT job_run_id, state, observed_at,
             row_number() OVER (PARTITION BY job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')),
s AS (SELECT job_run_id, observed_at AS terminal_at FROM t WHERE rn = 1),
r AS (SELECT DISTINCT * FROM job_runs),
rs AS (SELECT r.*, (epoch_us(s.terminal_at) - epoch_us(r.submitted_at)) / 1e6 AS duration_s
       FROM r LEFT JOIN s ON s.job_run_id = r.job_run_id)
, c AS (SELECT workflow_id, CAST(submitted_at AS DATE) AS day, duration_s / 3600.0 AS h,
               TRY_CAST(regexp_extract_all(spark_conf, '--conf\s+spark\.executor\.cores=(\S*)', 1)[-1] AS INTEGER) AS cores,
               regexp_extract_all(spark_conf, '--conf\s+spark\.executor\.memory=(\S*)', 1)[-1] AS mem
        FROM rs WHERE workflow_id IS NOT NULL),
m AS (SELECT *, TRY_CAST(regexp_extract(mem, '^\s*([0-9]+(?:\.[0-9]+)?)\s*([kKmMgGtT]?)\s*$', 1) AS DOUBLE)
                 * CASE lower(regexp_extract(mem, '^\s*([0-9]+(?:\.[0-9]+)?)\s*([kKmMgGtT]?)\s*$', 2))
                     WHEN 'k' THEN 1.0 / 1024 WHEN 'm' THEN 1.0 WHEN 'g' THEN 1024.0 WHEN 't' THEN 1048576.0
                     ELSE 1.0 / 1048576 END / 1024.0 AS gib
      FROM c)
SELECT workflow_id, day, count(*) AS runs, count(h) AS finished, coalesce(sum(h), 0.0) AS run_hours,
       coalesce(sum(h * cores), 0.0) AS executor_core_hours, coalesce(sum(h * gib), 0.0) AS executor_gib_hours
FROM m GROUP BY 1, 2
