-- The first 10 polls by observed_at, then poll_id, both descending.
SELECT * FROM run_polls ORDER BY observed_at DESC, poll_id DESC LIMIT 10
