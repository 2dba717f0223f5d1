SELECT id, hour, count(DISTINCT blockchain) AS chain_count,
       min(usd_price) AS min_price, max(usd_price) AS max_price,
       first(blockchain ORDER BY usd_price, blockchain) AS cheapest_chain,
       first(blockchain ORDER BY usd_price DESC, blockchain) AS dearest_chain,
       max(usd_price) / min(usd_price) AS price_ratio
FROM last_positive_prices
JOIN asset_metadata USING (blockchain, token_address)
GROUP BY ALL
HAVING chain_count >= 2
