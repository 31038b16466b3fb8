-- Events per type in [2024-01-14 00:00, 2024-01-15 00:00), labelled with the slice date.
SELECT DATE '2024-01-15' AS slice_date, event_type, count(*) AS n
FROM events
WHERE ts >= TIMESTAMP '2024-01-14 00:00:00' AND ts < TIMESTAMP '2024-01-15 00:00:00'
GROUP BY event_type
