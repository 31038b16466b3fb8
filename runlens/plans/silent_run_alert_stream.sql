WITH polls AS (
  SELECT DISTINCT application_id, job_run_id, observed_at, poll_id, state FROM run_polls
), ordered AS (
  SELECT *, lead(observed_at) OVER run AS next_at,
         count(*) FILTER (state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')) OVER run AS ended
  FROM polls WINDOW run AS (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id)
)
SELECT application_id, job_run_id, observed_at AS silent_since, state AS last_state, next_at AS resumed_at
FROM ordered
WHERE ended = 0 AND coalesce(next_at, (SELECT max(observed_at) FROM run_polls)) > observed_at + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY observed_at, poll_id) = 1
