WITH votes AS (
    SELECT *, date_trunc('hour', timestamp) AS hour
    FROM price_lines
    QUALIFY row_number() OVER (
        PARTITION BY provider, blockchain, token_address, hour
        ORDER BY timestamp DESC, line_id DESC) = 1
)
SELECT blockchain, token_address, hour, count(*) AS provider_count,
       median(usd_price) AS median_price, min(usd_price) AS min_price, max(usd_price) AS max_price,
       max(usd_price) > 1.05::DOUBLE * min(usd_price) AS disputed
FROM votes
GROUP BY ALL
