WITH latest AS (
    SELECT lower(token_address) AS token, usd_price
    FROM token_prices
    WHERE blockchain = 'ethereum' AND usd_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY token ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC) = 1
), units AS (
    SELECT lower(token_address) AS token, max(unit) AS unit
    FROM token_units WHERE blockchain = 'ethereum' GROUP BY ALL
)
SELECT holder, count(*) AS position_count, count(usd_price / unit) AS valued_count,
       coalesce(sum(balance::DOUBLE * usd_price / unit), 0) AS total_usd
FROM held_positions
LEFT JOIN latest ON latest.token = token_address
LEFT JOIN units ON units.token = token_address
GROUP BY ALL
