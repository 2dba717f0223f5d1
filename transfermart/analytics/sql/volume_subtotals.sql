SELECT ['chain_day', 'chain', 'day', 'total'][grouping(blockchain, day) + 1] AS level,
       blockchain, day, count(*) AS event_count,
       count(DISTINCT transaction_hash) AS transaction_count,
       count(DISTINCT lower(from_address)) AS sender_count,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM (SELECT *, block_timestamp::DATE AS day FROM valued_events WHERE block_timestamp IS NOT NULL)
GROUP BY CUBE (blockchain, day)
HAVING count(*) > 0
