-- SQL runs whose latest staged script embeds another statement than the run's sql_text.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) AS rn
           FROM store_objects WHERE regexp_matches(object_key, '(^|/)sql_template_[^/]*\.py$')),
s AS (SELECT 's3://' || bucket || '/' || object_key AS entry_point,
             CASE WHEN regexp_matches(decode(body), '(?s)spark\.sql\("(.*)"\)\s*\ndf\.show\(\)')
                  THEN replace(regexp_extract(decode(body), '(?s)spark\.sql\("(.*)"\)\s*\ndf\.show\(\)', 1), '\"', '"') END AS staged_sql
      FROM o WHERE rn = 1),
r AS (SELECT DISTINCT job_run_id, entry_point, submitted_at, sql_text FROM job_runs WHERE job_kind = 'SQL')
SELECT r.job_run_id, r.entry_point, r.submitted_at, r.sql_text, s.staged_sql
FROM r JOIN s ON s.entry_point = r.entry_point
WHERE s.staged_sql IS DISTINCT FROM r.sql_text
