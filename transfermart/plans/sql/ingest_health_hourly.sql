WITH repeats AS (
    SELECT message_id FROM message_transfers
    QUALIFY row_number() OVER (
        PARTITION BY transaction_hash, event_index ORDER BY received_at, message_id) > 1
), messages AS (
    SELECT *, date_trunc('hour', received_at) AS hour,
           message_id IN (SELECT message_id FROM repeats) AS is_repeat
    FROM judged_messages
)
SELECT hour, count(message_id) AS message_count,
       count(message_id) FILTER (reason IS NULL) AS accepted_count,
       count(*) FILTER (is_repeat) AS repeat_count,
       CASE WHEN accepted_count = 0 THEN 'silent'
            WHEN (message_count - accepted_count) * 20 > message_count THEN 'rejects'
            ELSE 'ok' END AS alert
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM messages)
LEFT JOIN messages USING (hour)
GROUP BY hour
