-- Peak number of closed run intervals [first poll, last poll] sharing an instant, per application and day.
WITH i AS (SELECT application_id, job_run_id, min(observed_at) AS s, max(observed_at) AS e
           FROM run_polls GROUP BY 1, 2),
d AS (SELECT application_id, job_run_id, s, e, unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS day
      FROM i),
c AS (SELECT application_id, job_run_id, CAST(day AS DATE) AS day,
             greatest(s, day) AS cs, least(e, day + INTERVAL 1 DAY) AS ce FROM d),
ev AS (SELECT application_id, day, cs AS t, 1 AS delta FROM c
       UNION ALL SELECT application_id, day, ce AS t, -1 AS delta FROM c),
r AS (SELECT application_id, day, sum(delta) OVER (PARTITION BY application_id, day ORDER BY t, delta DESC
                                                   ROWS UNBOUNDED PRECEDING) AS open FROM ev)
SELECT application_id, day, max(open) AS peak FROM r GROUP BY 1, 2
