-- Failed runs against runs with driver-log objects: both, failed only, logged only.
WITH p AS (SELECT DISTINCT poll_id, job_run_id, observed_at, state FROM run_polls),
t AS (SELECT job_run_id, state, observed_at,
             row_number() OVER (PARTITION BY job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')),
l AS (SELECT job_run_id, state,
             row_number() OVER (PARTITION BY job_run_id ORDER BY observed_at DESC, poll_id DESC) AS rn
      FROM p),
s AS (SELECT l.job_run_id, coalesce(t.state, l.state, 'PENDING') AS status,
             t.state IS NOT NULL AS is_terminal, t.observed_at AS terminal_at
      FROM l LEFT JOIN t ON t.job_run_id = l.job_run_id AND t.rn = 1 WHERE l.rn = 1),
r AS (SELECT DISTINCT * FROM job_runs),
rs AS (SELECT r.*, coalesce(s.status, 'PENDING') AS status, coalesce(s.is_terminal, false) AS is_terminal
       FROM r LEFT JOIN s ON s.job_run_id = r.job_run_id)
, f AS (SELECT DISTINCT job_run_id FROM rs WHERE status = 'FAILED'),
g AS (SELECT DISTINCT regexp_extract(object_key, '/jobs/([^/]+)/SPARK_DRIVER/', 1) AS job_run_id FROM store_objects
      WHERE regexp_extract(object_key, '/jobs/([^/]+)/SPARK_DRIVER/', 1) <> '')
SELECT coalesce(f.job_run_id, g.job_run_id) AS job_run_id, f.job_run_id IS NOT NULL AS in_failed,
       g.job_run_id IS NOT NULL AS in_logged,
       CASE WHEN f.job_run_id IS NOT NULL AND g.job_run_id IS NOT NULL THEN 'both'
            WHEN f.job_run_id IS NOT NULL THEN 'failed_only' ELSE 'logged_only' END AS category
FROM f FULL OUTER JOIN g ON f.job_run_id = g.job_run_id
