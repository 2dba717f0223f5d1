WITH as_loaded AS (
    SELECT e.*, p.usd_price AS old_price
    FROM valued_events e
    LEFT JOIN token_prices p
        ON p.blockchain = e.blockchain AND p.token_address = e.token_address
        AND date_trunc('hour', p.timestamp) = date_trunc('hour', e.block_timestamp)
        AND coalesce(p.inserted_at, TIMESTAMP '-infinity') < e.inserted_at::DATE + 1
    QUALIFY row_number() OVER (
        PARTITION BY e.blockchain, e.transaction_hash, e.event_index
        ORDER BY p.timestamp DESC, p.inserted_at DESC NULLS LAST, p.usd_price DESC NULLS LAST) = 1
)
SELECT blockchain, transaction_hash, event_index,
       raw_amount * old_price / unit AS old_usd, amount_usd AS new_usd
FROM as_loaded
JOIN token_units USING (blockchain, token_address)
WHERE raw_amount IS NOT NULL AND old_price IS DISTINCT FROM usd_price
