-- The poll log with repeated deliveries removed.
SELECT DISTINCT * FROM run_polls
