-- The last quote of each token and hour, even if its price is null.
SELECT *, date_trunc('hour', timestamp) AS hour
FROM token_prices
QUALIFY row_number() OVER (
    PARTITION BY blockchain, token_address, hour
    ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST) = 1
