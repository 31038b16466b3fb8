-- Holes between merged covered intervals [schedule_time - offset_hour, schedule_time) of successful runs;
-- an offset of zero or less covers nothing.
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
, c AS (SELECT DISTINCT workflow_id, schedule_time - offset_hour * INTERVAL 1 HOUR AS s, schedule_time AS e
        FROM rs WHERE schedule_time IS NOT NULL AND offset_hour > 0 AND status = 'SUCCESS'),
g AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY workflow_id ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s THEN 0 ELSE 1 END AS new
      FROM c),
k AS (SELECT *, sum(new) OVER (PARTITION BY workflow_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM g),
m AS (SELECT workflow_id, min(s) AS s, max(e) AS e FROM k GROUP BY workflow_id, grp),
q AS (SELECT workflow_id, lag(e) OVER (PARTITION BY workflow_id ORDER BY s) AS gap_start, s AS gap_end FROM m)
SELECT workflow_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS hours
FROM q WHERE gap_start IS NOT NULL
