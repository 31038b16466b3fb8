-- Every submission record once per occurrence, with the partition column last.
SELECT job_run_id, application_id, job_name, entry_point, sql_text, spark_conf, workflow_id, batch_id, task_seq,
       task_name, schedule_time, offset_hour, submitted_at, log_uri, job_kind
FROM job_runs
