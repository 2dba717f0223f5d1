-- The last non-null price of each token and hour.
SELECT blockchain, token_address, date_trunc('hour', timestamp) AS hour, usd_price
FROM token_prices
WHERE usd_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY blockchain, token_address, hour
    ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC) = 1
