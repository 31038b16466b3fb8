SELECT DISTINCT job_run_id, job_name, sql_text, submitted_at FROM job_runs
