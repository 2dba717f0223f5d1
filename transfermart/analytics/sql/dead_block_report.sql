WITH copies AS (
    SELECT t.*, h.block_hash AS final_hash,
           coalesce(t.block_hash <> h.block_hash, false) AS orphaned,
           bool_and(orphaned)
               OVER (PARTITION BY t.blockchain, transaction_hash, event_index) AS lost
    FROM token_transfers t
    LEFT JOIN block_headers h ON h.blockchain = t.blockchain AND h.block_number = t.block_number
)
SELECT blockchain, block_number, block_hash, final_hash,
       count(DISTINCT (transaction_hash, event_index)) AS event_count,
       count(DISTINCT (transaction_hash, event_index)) FILTER (lost) AS lost_count
FROM copies
WHERE orphaned
GROUP BY ALL
