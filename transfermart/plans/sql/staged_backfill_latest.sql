WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name DESC) AS age
    FROM (SELECT DISTINCT file_name FROM staged_logs)
), first_run AS (
    SELECT * EXCLUDE (file_name, age) FROM tracked_logs JOIN files USING (file_name) WHERE age = 2
)
SELECT * FROM first_run
UNION ALL
SELECT * EXCLUDE (file_name, age)
FROM tracked_logs JOIN files USING (file_name)
ANTI JOIN first_run USING (transaction_hash, event_index)
WHERE age = 1
