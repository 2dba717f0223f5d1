WITH kept AS (
    SELECT date_trunc('hour', block_timestamp) AS hour, amount_usd, transaction_hash
    FROM valued_events
    WHERE block_timestamp BETWEEN TIMESTAMP '2025-03-02' AND TIMESTAMP '2025-03-14'
)
SELECT hour AS block_timestamp, coalesce(sum(amount_usd), 0) AS total_usd,
       count(DISTINCT transaction_hash) AS transaction_count
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM kept)
LEFT JOIN kept USING (hour)
GROUP BY hour
