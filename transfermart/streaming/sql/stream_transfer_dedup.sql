SELECT *
FROM token_transfers
WHERE inserted_at <= block_timestamp + INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY blockchain, transaction_hash, event_index ORDER BY inserted_at) = 1
