SELECT 'job_runs' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM job_runs) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM job_runs) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM job_runs) n
UNION ALL
SELECT 'run_polls' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM run_polls) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM run_polls) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM run_polls) n
UNION ALL
SELECT 'executor_events' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM executor_events) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM executor_events) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM executor_events) n
UNION ALL
SELECT 'customer' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM customer) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM customer) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM customer) n
UNION ALL
SELECT 'orders' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM orders) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM orders) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM orders) n
UNION ALL
SELECT 'lineitem' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM lineitem) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM lineitem) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM lineitem) n
UNION ALL
SELECT 'events' AS table_name, d.column_name, n.total AS rows, n.total - f.filled AS nulls, d.distinct_values
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS('(.*)')) AS '\1' FROM events) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) d
JOIN (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\1' FROM events) ON COLUMNS(*) INTO NAME column_name VALUE filled) f USING (column_name)
CROSS JOIN (SELECT count(*) AS total FROM events) n
