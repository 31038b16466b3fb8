SELECT application_id, count(DISTINCT job_run_id) AS runs, max(submitted_at) AS last_submitted_at
FROM job_runs WHERE contains(sql_text, '${scheduleTime}') GROUP BY application_id
