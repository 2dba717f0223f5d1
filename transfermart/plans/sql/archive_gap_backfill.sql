WITH candidates AS (
    SELECT 'ethereum' AS blockchain, '0x' || right(topics[2], 40) AS from_address,
           '0x' || right(topics[3], 40) AS to_address, address AS token_address,
           word_amount AS raw_amount, transaction_hash, log_index AS event_index,
           block_timestamp, block_number
    FROM transfer_logs
    WHERE is_word AND address IS NOT NULL AND transaction_hash IS NOT NULL
      AND log_index IS NOT NULL AND topics[2] IS NOT NULL AND topics[3] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash, log_index
        ORDER BY block_timestamp NULLS LAST, block_number NULLS LAST, token_address,
                 from_address, to_address, raw_amount) = 1
)
SELECT c.* REPLACE (c.block_number::DOUBLE AS block_number), h.block_hash
FROM candidates c
LEFT JOIN (SELECT DISTINCT * FROM block_headers) h USING (blockchain, block_number)
ANTI JOIN token_transfers USING (blockchain, transaction_hash, event_index)
