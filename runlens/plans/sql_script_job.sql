-- Polls in state exactly FAILED, and distinct runs among them, per application.
SELECT application_id, count(*) AS polls, count(DISTINCT job_run_id) AS runs
FROM run_polls WHERE state = 'FAILED' GROUP BY application_id
