WITH logs AS (
    SELECT *, CASE WHEN transaction_hash IS NOT NULL AND log_index IS NOT NULL
                   THEN (transaction_hash, log_index) END AS key,
           min(file_name) OVER (PARTITION BY transaction_hash, log_index) AS first_file
    FROM staged_logs
)
SELECT file_name, count(*) AS row_count,
       count(*) FILTER (
           topics[1] = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef')
           AS transfer_count,
       min(block_number) AS first_block, max(block_number) AS last_block,
       count(DISTINCT key) AS key_count,
       count(DISTINCT key) FILTER (file_name = first_file) AS new_key_count,
       file_name = (SELECT max(file_name) FROM staged_logs) AS is_newest
FROM logs
GROUP BY file_name
