SELECT blockchain, token_address, hour, timestamp AS quoted_at, usd_price,
       quote_count, min_price, max_price
FROM last_quotes
JOIN (SELECT blockchain, token_address, date_trunc('hour', timestamp) AS hour,
             count(*) AS quote_count, min(usd_price) AS min_price, max(usd_price) AS max_price
      FROM token_prices GROUP BY ALL) USING (blockchain, token_address, hour)
