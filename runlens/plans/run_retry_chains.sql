-- Slots (workflow, schedule time) with their batches in first-submission order, tries and first successful try.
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
, b AS (SELECT batch_id, min(workflow_id) AS workflow_id, min(schedule_time) AS schedule_time,
               min(submitted_at) AS first_submitted_at
        FROM rs WHERE batch_id IS NOT NULL GROUP BY 1),
v AS (SELECT b.*, coalesce(NOT EXISTS (
          SELECT 1 FROM (SELECT DISTINCT workflow_id, task_seq FROM workflow_tasks) w
          WHERE w.workflow_id = b.workflow_id
            AND NOT EXISTS (SELECT 1 FROM rs WHERE rs.batch_id = b.batch_id AND rs.task_seq = w.task_seq
                            AND rs.status = 'SUCCESS')), true) AS ok
      FROM b WHERE workflow_id IS NOT NULL AND schedule_time IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY workflow_id, schedule_time ORDER BY first_submitted_at, batch_id) AS try
      FROM v)
SELECT workflow_id, schedule_time, list(batch_id ORDER BY try) AS batches, count(*) AS tries,
       bool_or(ok) AS succeeded, CAST(min(try) FILTER (WHERE ok) AS INTEGER) AS first_success_try
FROM o GROUP BY 1, 2
