-- Events with ts in [2024-01-14 00:00, 2024-01-15 00:00).
SELECT * FROM events WHERE ts >= TIMESTAMP '2024-01-14 00:00:00' AND ts < TIMESTAMP '2024-01-15 00:00:00'
