SELECT blockchain, token_address, symbol, timestamp, usd_price, decimals, inserted_at
FROM token_prices
LEFT JOIN asset_metadata USING (blockchain, token_address)
