WITH tokens AS (
    SELECT blockchain, token_address, count(*) AS valued_count, avg(log10(amount_usd)) AS magnitude
    FROM valued_events
    WHERE amount_usd > 0
    GROUP BY ALL
), chains AS (
    SELECT blockchain, list(magnitude ORDER BY magnitude)[(count(*) + 1) // 2] AS usual
    FROM tokens
    GROUP BY ALL
)
SELECT blockchain, token_address, decimals, valued_count, pow(10, magnitude) AS typical_usd,
       pow(10, usual) AS chain_typical_usd, round(magnitude - usual)::INT AS shift,
       abs(shift) >= 2 AND valued_count >= 5 AS suspect
FROM tokens
JOIN chains USING (blockchain)
JOIN (SELECT blockchain, token_address, max(decimals) AS decimals FROM asset_metadata GROUP BY ALL)
    USING (blockchain, token_address)
