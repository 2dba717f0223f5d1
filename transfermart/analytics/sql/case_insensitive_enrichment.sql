WITH lowered AS (
    SELECT * REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address,
                      lower(token_address) AS token_address),
           date_trunc('hour', block_timestamp) AS hour
    FROM earliest_copies
), quotes AS (
    SELECT blockchain, lower(token_address) AS token_address, hour, usd_price
    FROM last_quotes q
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, lower(q.token_address), hour
        ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST) = 1
), units AS (
    SELECT blockchain, lower(token_address) AS token_address, max(unit) AS unit
    FROM token_units GROUP BY ALL
)
SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash, event_index,
       from_address, to_address, token_address, raw_amount, raw_amount / unit AS amount,
       raw_amount * usd_price / unit AS amount_usd
FROM lowered
LEFT JOIN quotes USING (blockchain, token_address, hour)
LEFT JOIN units USING (blockchain, token_address)
