-- Runs whose status is FAILED, with the time and details of that first terminal poll.
WITH p AS (SELECT DISTINCT * FROM run_polls),
t AS (SELECT application_id, job_run_id, state, observed_at, state_details,
             row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED'))
SELECT application_id, job_run_id, observed_at AS failed_at, state_details AS details
FROM t WHERE rn = 1 AND state = 'FAILED'
