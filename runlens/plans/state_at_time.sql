-- Last state of each run at 2025-04-15 12:00:00 (polls at or before it).
WITH l AS (SELECT application_id, job_run_id, observed_at, state,
                  row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at DESC, poll_id DESC) AS rn
           FROM run_polls WHERE observed_at <= TIMESTAMP '2025-04-15 12:00:00')
SELECT application_id, job_run_id, observed_at, state AS state_at FROM l WHERE rn = 1
