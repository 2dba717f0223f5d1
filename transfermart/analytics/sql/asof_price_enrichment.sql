SELECT e.blockchain, e.transaction_hash, e.event_index, e.block_timestamp,
       p.timestamp AS quoted_at, p.usd_price, e.raw_amount * p.usd_price / u.unit AS amount_usd
FROM earliest_copies e
LEFT JOIN (SELECT * FROM token_prices WHERE usd_price IS NOT NULL) p
    ON p.blockchain = e.blockchain AND p.token_address = e.token_address
    AND p.timestamp BETWEEN e.block_timestamp - INTERVAL 24 HOUR AND e.block_timestamp
LEFT JOIN token_units u ON u.blockchain = e.blockchain AND u.token_address = e.token_address
QUALIFY row_number() OVER (
    PARTITION BY e.blockchain, e.transaction_hash, e.event_index
    ORDER BY p.timestamp DESC, p.inserted_at DESC NULLS LAST, p.usd_price DESC) = 1
