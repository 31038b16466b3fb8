-- Polls per state in each daily slice [t - 24 h, t), t from 2025-03-02 to 2025-06-01.
WITH t AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-02 00:00:00', TIMESTAMP '2025-06-01 00:00:00', INTERVAL 1 DAY)) AS schedule_time)
SELECT t.schedule_time, p.state, count(*) AS polls
FROM t JOIN run_polls p ON p.observed_at >= t.schedule_time - INTERVAL 24 HOUR AND p.observed_at < t.schedule_time
GROUP BY 1, 2
