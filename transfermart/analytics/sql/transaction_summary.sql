SELECT blockchain, transaction_hash, min(block_timestamp) AS first_time, count(*) AS event_count,
       count(*) - count(amount_usd) AS unpriced_count,
       count(DISTINCT lower(token_address)) AS token_count,
       count(DISTINCT lower(from_address)) AS sender_count,
       count(DISTINCT lower(to_address)) AS receiver_count,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM valued_events
GROUP BY ALL
