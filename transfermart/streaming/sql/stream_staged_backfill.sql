SELECT * EXCLUDE (file_name)
FROM tracked_logs
WHERE transaction_hash IS NOT NULL AND event_index IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_hash, event_index
    ORDER BY file_name, block_timestamp NULLS LAST, block_number NULLS LAST, contract_address,
             token_amount) = 1
