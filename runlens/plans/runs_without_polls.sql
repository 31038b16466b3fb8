-- Submitted runs with no poll at all.
SELECT DISTINCT job_run_id, application_id, job_name, submitted_at
FROM job_runs r
WHERE NOT EXISTS (SELECT 1 FROM run_polls p WHERE p.job_run_id = r.job_run_id)
