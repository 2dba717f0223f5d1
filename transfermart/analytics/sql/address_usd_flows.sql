SELECT blockchain, address, count(*) FILTER (sends) AS sent_count,
       count(*) FILTER (NOT sends) AS received_count,
       coalesce(sum(amount_usd) FILTER (sends), 0) AS sent_usd,
       coalesce(sum(amount_usd) FILTER (NOT sends), 0) AS received_usd,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM (SELECT *, lower(from_address) AS address, true AS sends FROM valued_events
      UNION ALL
      SELECT *, lower(to_address), false FROM valued_events)
WHERE address IS NOT NULL
GROUP BY ALL
