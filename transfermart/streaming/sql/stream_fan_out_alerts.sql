SELECT blockchain, lower(from_address) AS sender,
       time_bucket(INTERVAL 15 MINUTE, block_timestamp) - to_minutes(back) AS window_start,
       count(DISTINCT lower(to_address)) AS receiver_count, count(*) AS event_count
FROM first_arrivals, (VALUES (0), (15), (30), (45)) slides(back)
WHERE lower(from_address) <> '0x' || repeat('0', 40)
  AND to_address IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY ALL
HAVING receiver_count >= 5
