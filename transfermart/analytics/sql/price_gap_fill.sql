WITH spine AS (
    SELECT blockchain, token_address,
           unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM last_known_prices
    GROUP BY blockchain, token_address
)
SELECT s.*, p.usd_price, date_diff('hour', p.hour, s.hour) AS age_hours
FROM spine s
ASOF JOIN last_known_prices p
    ON p.blockchain = s.blockchain AND p.token_address = s.token_address AND s.hour >= p.hour
