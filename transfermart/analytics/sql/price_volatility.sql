WITH changes AS (
    SELECT p.blockchain, p.token_address, ln(p.usd_price / b.usd_price) AS log_return,
           p.usd_price / max(p.usd_price) OVER (
               PARTITION BY p.blockchain, p.token_address ORDER BY p.hour) AS peak_ratio
    FROM last_positive_prices p
    LEFT JOIN last_positive_prices b
        ON b.blockchain = p.blockchain AND b.token_address = p.token_address
        AND b.hour = p.hour - INTERVAL 1 HOUR
)
SELECT blockchain, token_address, count(*) AS hour_count, count(log_return) AS return_count,
       sqrt(avg(log_return * log_return)) AS volatility, min(peak_ratio) AS worst_peak_ratio
FROM changes
GROUP BY ALL
