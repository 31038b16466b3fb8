-- Runs, finished runs and run-hours per application and submission day.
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
rs AS (SELECT r.*, coalesce(s.status, 'PENDING') AS status, coalesce(s.is_terminal, false) AS is_terminal,
              s.terminal_at, (epoch_us(s.terminal_at) - epoch_us(r.submitted_at)) / 1e6 AS duration_s
       FROM r LEFT JOIN s ON s.job_run_id = r.job_run_id)
SELECT application_id, CAST(submitted_at AS DATE) AS day, count(*) AS runs, count(duration_s) AS finished,
       coalesce(sum(duration_s), 0.0) / 3600.0 AS run_hours
FROM rs GROUP BY 1, 2
