-- Per run: stretches of equal consecutive states (non-null) with the time each began.
WITH p AS (SELECT DISTINCT application_id, job_run_id, poll_id, observed_at, state FROM run_polls
           WHERE state IS NOT NULL),
c AS (SELECT *, lag(state) OVER w AS prev
      FROM p WINDOW w AS (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id))
SELECT application_id, job_run_id,
       list({'state': state, 'since': observed_at} ORDER BY observed_at, poll_id) AS history
FROM c WHERE prev IS NULL OR prev <> state GROUP BY 1, 2
