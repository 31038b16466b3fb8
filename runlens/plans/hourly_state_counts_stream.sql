-- Distinct polls per one-hour window of observed_at and state (null state is a group).
SELECT date_trunc('hour', observed_at) AS window_start, state, count(*) AS polls
FROM (SELECT DISTINCT * FROM run_polls) GROUP BY 1, 2
