-- Batches with workflow tasks that have no submission record in the batch.
WITH b AS (SELECT batch_id, min(workflow_id) AS workflow_id FROM job_runs WHERE batch_id IS NOT NULL GROUP BY 1),
m AS (SELECT b.batch_id, b.workflow_id, w.task_seq, w.task_name
      FROM b JOIN (SELECT DISTINCT workflow_id, task_seq, task_name FROM workflow_tasks) w ON w.workflow_id = b.workflow_id
      WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.batch_id = b.batch_id AND r.task_seq = w.task_seq))
SELECT batch_id, workflow_id, list(task_name ORDER BY task_seq, task_name) AS missing,
       CAST(min(task_seq) AS INTEGER) AS first_missing_seq
FROM m GROUP BY 1, 2
