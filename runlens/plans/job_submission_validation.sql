-- Distinct submission records breaking at least one rule, with the sorted rule codes.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_run_id) AS k FROM job_runs) WHERE k = 1),
c AS (SELECT r.job_run_id, list_sort(list_filter([
          CASE WHEN a.application_id IS NULL THEN 'unknown_application' END,
          CASE WHEN a.application_id IS NOT NULL AND a.app_type IS DISTINCT FROM 'Spark' THEN 'not_spark' END,
          CASE WHEN r.job_kind = 'SQL' AND (r.sql_text IS NULL OR regexp_matches(r.sql_text, '^[ \t\n\x0b\f\r]*$')) THEN 'missing_sql' END,
          CASE WHEN NOT coalesce(starts_with(r.entry_point, 's3://'), false) THEN 'bad_entry_point' END,
          CASE WHEN r.workflow_id IS NOT NULL AND r.offset_hour IS NULL THEN 'missing_offset' END,
          CASE WHEN r.offset_hour < 0 THEN 'negative_offset' END], lambda x: x IS NOT NULL)) AS reasons
      FROM r LEFT JOIN applications a ON a.application_id = r.application_id)
SELECT job_run_id, reasons FROM c WHERE len(reasons) > 0
