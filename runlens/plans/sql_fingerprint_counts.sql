-- Distinct runs per normalised SQL text (lower case, white space runs collapsed, trimmed).
WITH r AS (SELECT DISTINCT job_run_id, sql_text, submitted_at FROM job_runs WHERE sql_text IS NOT NULL)
SELECT trim(regexp_replace(lower(sql_text), '[ \t\n\x0b\f\r]+', ' ', 'g')) AS fingerprint,
       count(*) AS runs, min(submitted_at) AS first_submitted_at
FROM r GROUP BY 1
