WITH sent AS (
    SELECT blockchain, lower(from_address) AS sender, block_timestamp, transaction_hash,
           (block_timestamp - lag(block_timestamp) OVER (
               PARTITION BY blockchain, sender ORDER BY block_timestamp)
               <= INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM first_arrivals
    WHERE lower(from_address) <> '0x' || repeat('0', 40) AND block_timestamp IS NOT NULL
), numbered AS (
    SELECT *, max(block_timestamp) FILTER (opens) OVER (
        PARTITION BY blockchain, sender ORDER BY block_timestamp) AS session_start
    FROM sent
)
SELECT blockchain, sender, session_start, max(block_timestamp) AS session_end,
       count(*) AS event_count, count(DISTINCT transaction_hash) AS transaction_count
FROM numbered
GROUP BY ALL
