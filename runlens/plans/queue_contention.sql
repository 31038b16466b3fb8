WITH events AS (
  SELECT DISTINCT event_id, application_id, job_run_id, event, event_time, executor_id FROM executor_events
), added AS (
  SELECT application_id, job_run_id, executor_id, min(event_time) AS start
  FROM events WHERE event = 'ExecutorAdded' AND executor_id IS NOT NULL GROUP BY ALL
), lives AS (
  SELECT a.application_id, a.job_run_id, a.executor_id, a.start,
         coalesce(min(e.event_time), TIMESTAMP '9999-01-01') AS stop
  FROM added a
  LEFT JOIN events e ON e.application_id = a.application_id AND e.job_run_id = a.job_run_id AND e.event_time >= a.start
    AND (e.event = 'ApplicationEnd' OR (e.event = 'ExecutorRemoved' AND e.executor_id = a.executor_id))
  GROUP BY ALL
), waits AS (
  SELECT DISTINCT r.job_run_id, r.application_id, r.submitted_at AS since, p.started
  FROM job_runs r
  JOIN (SELECT job_run_id, min(observed_at) AS started FROM run_polls WHERE state = 'RUNNING' GROUP BY 1) p USING (job_run_id)
)
SELECT w.job_run_id, w.application_id, greatest(0, epoch_us(w.started - w.since) / 1000000.0) AS wait_s,
       count(DISTINCT l.job_run_id) AS other_runs,
       coalesce(sum(epoch_us(least(l.stop, w.started) - greatest(l.start, w.since))) FILTER (l.start IS NOT NULL), 0) / 3600000000.0 AS other_executor_hours
FROM waits w
LEFT JOIN lives l ON l.application_id = w.application_id AND l.job_run_id <> w.job_run_id
  AND l.start < w.started AND l.stop > w.since AND l.stop > l.start AND w.started > w.since
GROUP BY ALL
