SELECT blockchain, transaction_hash, event_index, count(*) AS candidate_count,
       count(DISTINCT usd_price) AS price_count,
       min(raw_amount * usd_price / unit) AS low_usd, max(raw_amount * usd_price / unit) AS high_usd
FROM earliest_copies
JOIN token_prices USING (blockchain, token_address)
LEFT JOIN token_units USING (blockchain, token_address)
WHERE usd_price IS NOT NULL AND date_trunc('hour', timestamp) = date_trunc('hour', block_timestamp)
GROUP BY ALL
HAVING price_count >= 2
