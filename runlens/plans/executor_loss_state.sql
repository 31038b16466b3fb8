SELECT e.event_id, e.application_id, e.job_run_id, e.executor_id, e.event_time, e.reason,
       p.last.observed_at AS observed_at, p.last.state AS state
FROM (SELECT DISTINCT * FROM executor_events WHERE event = 'ExecutorRemoved') e
LEFT JOIN LATERAL (
  SELECT max({'observed_at': observed_at, 'poll_id': poll_id, 'state': state}) AS last
  FROM run_polls p
  WHERE p.application_id = e.application_id AND p.job_run_id = e.job_run_id AND p.observed_at <= e.event_time
) p ON true
