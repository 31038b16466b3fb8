-- Staged-script names used by two or more distinct SQL runs.
WITH r AS (SELECT DISTINCT job_run_id, entry_point, sql_text, submitted_at FROM job_runs WHERE job_kind = 'SQL')
SELECT entry_point, count(*) AS runs, count(DISTINCT sql_text) AS texts,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM r GROUP BY 1 HAVING count(*) >= 2
