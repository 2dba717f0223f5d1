SELECT blockchain, date_trunc('hour', block_timestamp) AS hour, count(*) AS event_count,
       count(DISTINCT transaction_hash) AS transaction_count,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM valued_events
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
