-- Runs with no terminal poll whose last poll is over 6 hours before 2025-06-01.
WITH p AS (SELECT DISTINCT * FROM run_polls),
l AS (SELECT application_id, job_run_id, observed_at, state,
             row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at DESC, poll_id DESC) AS rn,
             count(*) OVER (PARTITION BY application_id, job_run_id) AS polls,
             count(*) FILTER (WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED'))
                 OVER (PARTITION BY application_id, job_run_id) AS terminal_polls
      FROM p)
SELECT application_id, job_run_id, observed_at AS last_observed_at, state AS last_state, polls
FROM l
WHERE rn = 1 AND terminal_polls = 0 AND observed_at < TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 6 HOUR
