-- Longest streak of consecutive non-SUCCESS finished runs per job name and where it starts.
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
, f AS (SELECT job_name, job_run_id, submitted_at, status = 'SUCCESS' AS ok,
               sum(CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY job_name ORDER BY submitted_at, job_run_id ROWS UNBOUNDED PRECEDING) AS oks
        FROM rs WHERE is_terminal),
k AS (SELECT job_name, oks, count(*) AS len, min(submitted_at) AS start FROM f WHERE NOT ok GROUP BY 1, 2),
b AS (SELECT job_name, len, start, row_number() OVER (PARTITION BY job_name ORDER BY len DESC, start) AS rn FROM k)
SELECT n.job_name, coalesce(b.len, 0) AS longest_streak, b.start AS streak_start
FROM (SELECT DISTINCT job_name FROM f) n LEFT JOIN b ON b.job_name = n.job_name AND b.rn = 1
