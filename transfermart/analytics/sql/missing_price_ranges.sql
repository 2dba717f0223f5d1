WITH used AS (
    SELECT blockchain, token_address, date_trunc('hour', block_timestamp) AS hour,
           raw_amount / unit IS NOT NULL AS valuable
    FROM earliest_copies
    LEFT JOIN token_units USING (blockchain, token_address)
    WHERE block_timestamp IS NOT NULL
)
SELECT u.blockchain, u.token_address, min(u.hour) AS first_hour, max(u.hour) AS last_hour,
       count(DISTINCT u.hour) AS hour_count, count(*) FILTER (valuable) AS event_count,
       count(*) FILTER (NOT valuable) AS unvaluable_count
FROM used u
ASOF LEFT JOIN (SELECT * FROM last_quotes WHERE usd_price IS NOT NULL) q
    ON q.blockchain = u.blockchain AND q.token_address = u.token_address AND u.hour >= q.hour
WHERE q.hour IS DISTINCT FROM u.hour
GROUP BY u.blockchain, u.token_address, q.hour
