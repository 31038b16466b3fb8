-- Polls of runs the submission log does not know, one row per run id.
SELECT job_run_id, count(DISTINCT poll_id) AS polls,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       list_sort(list(DISTINCT application_id)) AS application_ids
FROM run_polls p
WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.job_run_id = p.job_run_id)
GROUP BY job_run_id
