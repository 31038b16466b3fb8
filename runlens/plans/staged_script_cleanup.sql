-- Staged SQL scripts: versions, bytes, runs using them, and whether all those runs ended.
WITH p AS (SELECT DISTINCT poll_id, job_run_id, observed_at, state FROM run_polls),
t AS (SELECT job_run_id, state, observed_at,
             row_number() OVER (PARTITION BY job_run_id ORDER BY observed_at, poll_id) AS rn
      FROM p WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')),
l AS (SELECT job_run_id, state,
             row_number() OVER (PARTITION BY job_run_id ORDER BY observed_at DESC, poll_id DESC) AS rn
      FROM p),
s AS (SELECT l.job_run_id, coalesce(t.state, l.state, 'PENDING') AS status,
             t.state IS NOT NULL AS is_terminal, t.observed_at AS terminal_at
      FROM l LEFT JOIN t ON t.job_run_id = l.job_run_id AND t.rn = 1 WHERE l.rn = 1),
r AS (SELECT DISTINCT * FROM job_runs),
rs AS (SELECT r.*, coalesce(s.status, 'PENDING') AS status, coalesce(s.is_terminal, false) AS is_terminal
       FROM r LEFT JOIN s ON s.job_run_id = r.job_run_id)
, o AS (SELECT bucket, object_key, count(*) AS versions, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
        FROM store_objects WHERE regexp_matches(object_key, '(^|/)sql_template_[^/]*\.py$') GROUP BY 1, 2)
SELECT o.bucket, o.object_key, o.versions, o.total_bytes, count(rs.job_run_id) AS runs,
       coalesce(bool_and(rs.is_terminal), true) AS deletable
FROM o LEFT JOIN rs ON rs.entry_point = 's3://' || o.bucket || '/' || o.object_key
GROUP BY 1, 2, 3, 4
