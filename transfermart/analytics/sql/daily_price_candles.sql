WITH quotes AS (
    SELECT * FROM token_prices
    WHERE usd_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, token_address, timestamp
        ORDER BY inserted_at DESC NULLS LAST, usd_price DESC) = 1
)
SELECT blockchain, token_address, timestamp::DATE AS day,
       arg_min(usd_price, timestamp) AS open_price, max(usd_price) AS high_price,
       min(usd_price) AS low_price, arg_max(usd_price, timestamp) AS close_price,
       count(*) AS quote_count
FROM quotes
GROUP BY ALL
