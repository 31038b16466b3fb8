-- The streamed runs table, once every poll has arrived, equals the status over all polls.
WITH p AS (SELECT DISTINCT * FROM run_polls),
t AS (SELECT application_id, job_run_id, state,
             row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')),
l AS (SELECT application_id, job_run_id, state,
             row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at DESC, poll_id DESC) AS rn
      FROM p)
SELECT l.application_id, l.job_run_id,
       coalesce(t.state, l.state, 'PENDING') AS status,
       t.state IS NOT NULL AS is_terminal,
       coalesce(t.state, l.state, 'PENDING') = 'SUCCESS' AS success
FROM l LEFT JOIN t ON t.application_id = l.application_id AND t.job_run_id = l.job_run_id AND t.rn = 1
WHERE l.rn = 1
