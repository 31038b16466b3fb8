-- Per workflow with SCRIPT tasks: those tasks and the workflow's distinct batches.
WITH t AS (SELECT workflow_id, count(DISTINCT task_seq) AS tasks FROM workflow_tasks
           WHERE task_type = 'SCRIPT' GROUP BY 1),
b AS (SELECT workflow_id, count(DISTINCT batch_id) AS batches FROM job_runs WHERE batch_id IS NOT NULL GROUP BY 1)
SELECT t.workflow_id, t.tasks, coalesce(b.batches, 0) AS batches FROM t LEFT JOIN b USING (workflow_id)
