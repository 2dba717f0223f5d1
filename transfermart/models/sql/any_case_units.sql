-- The base units of one whole token, whatever the case of its address.
SELECT blockchain, lower(token_address) AS token_address, max(unit) AS unit
FROM token_units GROUP BY ALL
