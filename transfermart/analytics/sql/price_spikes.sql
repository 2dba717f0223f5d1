SELECT blockchain, token_address, p.hour, p.usd_price,
       list(h.usd_price ORDER BY h.usd_price)[(count(*) + 1) // 2] AS baseline,
       count(*) AS history_count
FROM last_known_prices p
JOIN last_known_prices h USING (blockchain, token_address)
WHERE h.hour >= p.hour - INTERVAL 24 HOUR AND h.hour < p.hour
GROUP BY ALL
HAVING history_count >= 3 AND baseline > 0
   AND (p.usd_price > 2 * baseline OR p.usd_price < baseline / 2)
