-- Counts of state changes between consecutive distinct non-null-state polls of each run.
WITH p AS (SELECT DISTINCT application_id, job_run_id, poll_id, observed_at, state FROM run_polls
           WHERE state IS NOT NULL),
c AS (SELECT application_id, job_run_id, lag(state) OVER w AS from_state, state AS to_state
      FROM p WINDOW w AS (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id))
SELECT from_state, to_state, count(*) AS transitions,
       count(DISTINCT (application_id, job_run_id)) AS runs
FROM c WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY 1, 2
