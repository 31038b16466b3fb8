-- Sessions of each run's distinct polls, split where the gap exceeds 300 seconds.
WITH p AS (SELECT DISTINCT application_id, job_run_id, poll_id, observed_at FROM run_polls),
f AS (SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL
                       OR epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w) > 300e6 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id
                             ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT application_id, job_run_id, CAST(session_no AS INTEGER) AS session_no,
       min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS polls
FROM n GROUP BY 1, 2, 3
