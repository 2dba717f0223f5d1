-- One row per event: the copy that was committed first.
SELECT *
FROM token_transfers
QUALIFY row_number() OVER (
    PARTITION BY blockchain, transaction_hash, event_index ORDER BY inserted_at) = 1
