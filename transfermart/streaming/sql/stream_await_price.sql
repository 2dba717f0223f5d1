SELECT e.blockchain, e.transaction_hash, e.event_index, e.block_timestamp,
       p.timestamp AS quoted_at, p.usd_price, e.raw_amount * p.usd_price / u.unit AS amount_usd
FROM first_arrivals e
LEFT JOIN token_prices p
    ON p.blockchain = e.blockchain AND p.token_address = e.token_address
    AND date_trunc('hour', p.timestamp) = date_trunc('hour', e.block_timestamp)
    AND coalesce(p.inserted_at, TIMESTAMP '-infinity') <= e.inserted_at + INTERVAL 2 HOUR
LEFT JOIN token_units u ON u.blockchain = e.blockchain AND u.token_address = e.token_address
QUALIFY row_number() OVER (
    PARTITION BY e.blockchain, e.transaction_hash, e.event_index
    ORDER BY p.timestamp DESC, p.inserted_at DESC NULLS LAST, p.usd_price DESC NULLS LAST) = 1
