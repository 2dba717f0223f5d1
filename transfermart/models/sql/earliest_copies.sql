-- One row per event: the copy with the earliest time.
SELECT *
FROM token_transfers
QUALIFY row_number() OVER (
    PARTITION BY blockchain, transaction_hash, event_index
    ORDER BY block_timestamp NULLS LAST, inserted_at) = 1
