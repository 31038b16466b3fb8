-- Seconds from submission to the first RUNNING poll, summarised per application
-- (median: the lower middle value for an even count).
WITH r AS (SELECT DISTINCT job_run_id, application_id, submitted_at FROM job_runs),
s AS (SELECT job_run_id, min(observed_at) AS started_at FROM run_polls WHERE state = 'RUNNING' GROUP BY 1),
d AS (SELECT application_id, (epoch_us(started_at) - epoch_us(submitted_at)) / 1e6 AS d
      FROM r JOIN s USING (job_run_id)),
o AS (SELECT application_id, d, row_number() OVER (PARTITION BY application_id ORDER BY d) AS i,
             count(*) OVER (PARTITION BY application_id) AS n FROM d)
SELECT application_id, count(*) AS runs, min(d) AS min_delay_s, max(d) AS max_delay_s, avg(d) AS avg_delay_s,
       max(d) FILTER (WHERE i = (n + 1) // 2) AS median_delay_s
FROM o GROUP BY 1
