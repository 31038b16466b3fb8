WITH polls AS (
  SELECT job_run_id, min(observed_at) FILTER (state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')) AS terminal_at,
         max(observed_at) AS last_at
  FROM run_polls GROUP BY job_run_id
), runs AS (
  SELECT DISTINCT job_run_id, job_name, terminal_at IS NOT NULL AS done,
         greatest(0, CAST(floor(epoch_us(coalesce(terminal_at, last_at) - submitted_at) / 1000000.0) AS BIGINT)) AS after_s
  FROM job_runs JOIN polls USING (job_run_id)
), times AS (
  SELECT job_name, after_s, count(*) FILTER (done) AS finished FROM runs GROUP BY ALL
), risk AS (
  SELECT t.*, (SELECT count(*) FROM runs r WHERE r.job_name = t.job_name AND r.after_s >= t.after_s) AS at_risk
  FROM times t WHERE finished > 0
)
SELECT job_name, after_s, at_risk, finished,
       product(1 - finished / at_risk) OVER (PARTITION BY job_name ORDER BY after_s) AS unfinished_share
FROM risk
