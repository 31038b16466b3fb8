-- Distinct SQL runs per application name.
SELECT a.name AS app_name, count(DISTINCT r.job_run_id) AS runs
FROM job_runs r JOIN applications a ON a.application_id = r.application_id
WHERE r.job_kind = 'SQL' GROUP BY a.name
