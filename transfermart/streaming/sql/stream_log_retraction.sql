WITH standing AS (
    SELECT * FROM message_transfers
    QUALIFY NOT bool_or(removed) OVER (PARTITION BY transaction_hash, event_index, block_hash)
)
SELECT transaction_hash, event_index, block_hash, token_address, raw_amount, block_timestamp
FROM standing
QUALIFY row_number() OVER (
    PARTITION BY transaction_hash, event_index ORDER BY received_at, message_id) = 1
