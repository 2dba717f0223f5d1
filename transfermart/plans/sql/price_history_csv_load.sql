SELECT blockchain, token_address, timestamp, usd_price, provider
FROM price_lines
ANTI JOIN token_prices USING (blockchain, token_address, timestamp)
QUALIFY line_id = max(line_id) OVER (PARTITION BY blockchain, token_address, timestamp)
