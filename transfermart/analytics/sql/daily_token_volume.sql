SELECT blockchain, token_address, block_timestamp::DATE AS day, count(*) AS event_count,
       count(amount_usd) AS priced_count, count(DISTINCT transaction_hash) AS transaction_count,
       coalesce(sum(amount_usd), 0) AS total_usd, max(amount_usd) AS max_usd
FROM valued_events
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
