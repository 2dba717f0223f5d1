-- Each stretch of deliveries in which a token's facts stayed the same.
WITH latest AS (
    SELECT * FROM asset_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY blockchain, token_address, delivered_on)
), changes AS (
    SELECT * FROM latest
    QUALIFY (id, symbol, name, decimals, provider) IS DISTINCT FROM
        lag((id, symbol, name, decimals, provider))
            OVER (PARTITION BY blockchain, token_address ORDER BY delivered_on)
)
SELECT blockchain, token_address, delivered_on AS valid_from,
       lead(delivered_on) OVER (PARTITION BY blockchain, token_address ORDER BY delivered_on)
           AS valid_to,
       id, symbol, name, decimals, provider
FROM changes
