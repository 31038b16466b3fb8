-- Runs seen in two or more distinct terminal states, in order of first sight.
WITH f AS (SELECT application_id, job_run_id, state, min((observed_at, poll_id)) AS first_seen
           FROM run_polls WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')
           GROUP BY 1, 2, 3)
SELECT application_id, job_run_id, list(state ORDER BY first_seen) AS terminal_states
FROM f GROUP BY 1, 2 HAVING count(*) >= 2
