-- Gaps in seconds between consecutive distinct polls of each run with 2+ polls.
WITH p AS (SELECT DISTINCT application_id, job_run_id, poll_id, observed_at FROM run_polls),
g AS (SELECT application_id, job_run_id,
             (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w)) / 1e6 AS gap
      FROM p WINDOW w AS (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id))
SELECT application_id, job_run_id, count(gap) AS gaps, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
       avg(gap) AS avg_gap_s
FROM g GROUP BY 1, 2 HAVING count(gap) >= 1
