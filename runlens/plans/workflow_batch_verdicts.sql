-- One verdict per scheduled batch: complete, success and failed task names in task order.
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
, b AS (SELECT batch_id, min(workflow_id) AS workflow_id FROM rs WHERE batch_id IS NOT NULL GROUP BY 1),
e AS (SELECT b.batch_id, w.task_seq,
             EXISTS (SELECT 1 FROM rs WHERE rs.batch_id = b.batch_id AND rs.task_seq = w.task_seq AND rs.is_terminal) AS done,
             EXISTS (SELECT 1 FROM rs WHERE rs.batch_id = b.batch_id AND rs.task_seq = w.task_seq AND rs.status = 'SUCCESS') AS ok
      FROM b JOIN (SELECT DISTINCT workflow_id, task_seq FROM workflow_tasks) w ON w.workflow_id = b.workflow_id),
f AS (SELECT batch_id,
             string_agg(task_name, ', ' ORDER BY task_seq, task_name) AS failed_tasks
      FROM rs WHERE batch_id IS NOT NULL AND status IN ('FAILED', 'CANCELLING', 'CANCELLED') GROUP BY 1)
SELECT b.batch_id, b.workflow_id,
       coalesce((SELECT bool_and(done) FROM e WHERE e.batch_id = b.batch_id), true) AS complete,
       coalesce((SELECT bool_and(ok) FROM e WHERE e.batch_id = b.batch_id), true) AS success,
       coalesce(f.failed_tasks, '') AS failed_tasks
FROM b LEFT JOIN f ON f.batch_id = b.batch_id
