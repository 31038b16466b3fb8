SELECT application_id, count(*) AS runs, count(*) FILTER (contains(sql_text, ';')) AS with_semicolon
FROM (SELECT DISTINCT job_run_id, application_id, sql_text FROM job_runs WHERE job_kind = 'SQL')
GROUP BY application_id
