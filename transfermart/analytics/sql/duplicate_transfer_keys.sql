SELECT blockchain, transaction_hash, event_index, count(*) AS row_count,
       count(DISTINCT inserted_at) AS delivery_count,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       count(DISTINCT block_hash) AS block_hash_count, count(DISTINCT raw_amount) AS amount_count
FROM token_transfers
GROUP BY ALL
HAVING count(*) > 1
