-- Distinct polls whose state is null or not one of the service's exact state names.
SELECT DISTINCT poll_id, job_run_id, state,
       CASE WHEN state IS NULL THEN 'null'
            WHEN upper(trim(state, E' \t\n\r\x0b\x0c')) IN ('SUBMITTED', 'PENDING', 'SCHEDULED', 'RUNNING',
                 'SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED') THEN 'case_or_space'
            ELSE 'unknown' END AS reason
FROM run_polls
WHERE state IS NULL OR state NOT IN ('SUBMITTED', 'PENDING', 'SCHEDULED', 'RUNNING', 'SUCCESS', 'FAILED',
                                     'CANCELLING', 'CANCELLED')
