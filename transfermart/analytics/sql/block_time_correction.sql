WITH corrected AS (
    SELECT e.blockchain, e.transaction_hash, e.event_index, e.token_address, e.raw_amount,
           coalesce(h.block_timestamp, e.block_timestamp) AS true_time,
           date_trunc('hour', true_time) AS hour, h.block_hash IS NOT NULL AS has_header,
           date_diff('second', date_trunc('second', h.block_timestamp),
                     date_trunc('second', e.block_timestamp)) AS lag_seconds
    FROM earliest_copies e
    LEFT JOIN (SELECT DISTINCT * FROM block_headers) h
        ON h.blockchain = e.blockchain AND h.block_number = e.block_number
)
SELECT blockchain, transaction_hash, event_index, true_time AS block_timestamp,
       has_header, lag_seconds, raw_amount * usd_price / unit AS amount_usd
FROM corrected
LEFT JOIN last_quotes USING (blockchain, token_address, hour)
LEFT JOIN token_units USING (blockchain, token_address)
