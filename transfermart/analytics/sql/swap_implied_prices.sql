WITH timed AS (
    SELECT * FROM swap_trades
    JOIN (SELECT blockchain, transaction_hash, date_trunc('hour', min(block_timestamp)) AS hour
          FROM earliest_copies GROUP BY ALL) USING (blockchain, transaction_hash)
), sides AS (
    SELECT blockchain, hour, sold_token AS own, sold_raw AS own_raw, bought_token AS other,
           bought_raw AS other_raw
    FROM timed
    UNION ALL
    SELECT blockchain, hour, bought_token, bought_raw, sold_token, sold_raw FROM timed
), observed AS (
    SELECT s.blockchain, own AS token_address, s.hour, q.usd_price * (other_raw / o.unit) AS worth,
           own_raw / u.unit AS quantity
    FROM sides s
    JOIN any_case_units u ON (u.blockchain, u.token_address) = (s.blockchain, own)
    JOIN any_case_units o ON (o.blockchain, o.token_address) = (s.blockchain, other)
    JOIN any_case_quotes q ON (q.blockchain, q.token_address) = (s.blockchain, other)
    WHERE q.hour = s.hour AND q.usd_price > 0
)
SELECT blockchain, token_address, hour, count(*) AS swap_count, sum(worth) AS volume_usd,
       median(worth / quantity) AS implied_price, max(usd_price) AS quoted_price
FROM observed
LEFT JOIN any_case_quotes USING (blockchain, token_address, hour)
GROUP BY ALL
