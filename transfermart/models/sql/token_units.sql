-- The base units in one whole token.
SELECT blockchain, token_address, pow(10, max(decimals)) AS unit
FROM asset_metadata
GROUP BY ALL
