WITH committed AS (
    SELECT 'token_transfers' AS table_name, blockchain, block_timestamp AS own_time, inserted_at
    FROM token_transfers
    UNION ALL
    SELECT 'token_prices', blockchain, timestamp, inserted_at FROM token_prices
)
SELECT table_name, blockchain, inserted_at::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (inserted_at > own_time + INTERVAL 1 HOUR) AS over_an_hour,
       count(*) FILTER (inserted_at > own_time + INTERVAL 24 HOUR) AS over_a_day,
       max(date_diff('second', date_trunc('second', own_time), date_trunc('second', inserted_at)))
           AS max_delay_seconds,
       max(own_time) AS newest
FROM committed
GROUP BY ALL
