WITH explained AS (
    SELECT blockchain, token_address, CASE
        WHEN block_timestamp IS NULL THEN 'no_timestamp'
        WHEN raw_amount IS NULL THEN 'no_amount'
        WHEN q.timestamp IS NULL AND (blockchain, lower(token_address), hour) IN (
            SELECT (blockchain, lower(token_address), hour) FROM last_quotes) THEN 'address_case'
        WHEN (blockchain, token_address) NOT IN (
            SELECT (blockchain, token_address) FROM token_prices) THEN 'never_quoted'
        WHEN q.timestamp IS NULL THEN 'no_quote_in_hour'
        WHEN q.usd_price IS NULL THEN 'null_price'
        WHEN unit IS NULL THEN 'no_metadata'
    END AS cause
    FROM (SELECT *, date_trunc('hour', block_timestamp) AS hour FROM earliest_copies)
    LEFT JOIN last_quotes q USING (blockchain, token_address, hour)
    LEFT JOIN token_units USING (blockchain, token_address)
)
SELECT *, count(*) AS event_count
FROM explained
WHERE cause IS NOT NULL
GROUP BY ALL
