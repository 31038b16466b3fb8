-- Distinct polls, polls arriving over an hour late, and the greatest lag, per application and day.
WITH p AS (SELECT DISTINCT poll_id, application_id, observed_at, ingested_at FROM run_polls)
SELECT application_id, CAST(observed_at AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 > 3600) AS late,
       max((epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6) AS max_lag_s
FROM p GROUP BY 1, 2
