-- Error events per user.
SELECT user_id, count(*) AS events FROM events WHERE event_type = 'error' GROUP BY user_id
