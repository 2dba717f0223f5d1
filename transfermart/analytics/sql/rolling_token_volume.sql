WITH hourly AS (
    SELECT blockchain, token_address, date_trunc('hour', block_timestamp) AS hour,
           coalesce(sum(amount_usd), 0) AS hour_usd, count(*) AS event_count
    FROM valued_events
    WHERE block_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT blockchain, token_address, h.hour, h.hour_usd, sum(t.hour_usd) AS trailing_usd,
       sum(t.event_count)::BIGINT AS trailing_events
FROM hourly h
JOIN hourly t USING (blockchain, token_address)
WHERE t.hour BETWEEN h.hour - INTERVAL 23 HOUR AND h.hour
GROUP BY ALL
