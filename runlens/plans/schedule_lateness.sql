-- Per workflow: batches, mean and greatest delay from schedule time to first submission, batches over a minute late.
WITH b AS (SELECT batch_id, min(workflow_id) AS workflow_id, min(schedule_time) AS schedule_time,
                  min(submitted_at) AS first_submitted_at
           FROM job_runs WHERE batch_id IS NOT NULL AND schedule_time IS NOT NULL GROUP BY 1),
d AS (SELECT workflow_id, (epoch_us(first_submitted_at) - epoch_us(schedule_time)) / 1e6 AS delay
      FROM b WHERE workflow_id IS NOT NULL)
SELECT workflow_id, count(*) AS batches, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 60) AS late_batches
FROM d GROUP BY 1
