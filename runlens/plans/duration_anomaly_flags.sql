-- Runs slower than the job's median plus 5 median absolute deviations (jobs with 10+ durations).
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
, d AS (SELECT job_name, job_run_id, duration_s FROM rs WHERE duration_s IS NOT NULL),
m AS (SELECT job_name, median(duration_s) AS median_s FROM d GROUP BY 1 HAVING count(*) >= 10),
a AS (SELECT d.job_name, median(abs(d.duration_s - m.median_s)) AS mad_s FROM d JOIN m USING (job_name) GROUP BY 1)
SELECT d.job_name, d.job_run_id, d.duration_s, m.median_s, a.mad_s
FROM d JOIN m USING (job_name) JOIN a USING (job_name)
WHERE a.mad_s > 0 AND d.duration_s > m.median_s + 5 * a.mad_s
