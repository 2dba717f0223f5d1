SELECT blockchain, hour, count(*) AS event_count,
       count(DISTINCT transaction_hash) AS transaction_count,
       coalesce(sum(raw_amount * usd_price / unit), 0) AS total_usd
FROM (SELECT *, date_trunc('hour', block_timestamp) AS hour FROM first_arrivals)
LEFT JOIN last_quotes USING (blockchain, token_address, hour)
LEFT JOIN token_units USING (blockchain, token_address)
WHERE hour IS NOT NULL
GROUP BY ALL
