WITH delivered AS (
    SELECT * FROM asset_lines
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, token_address ORDER BY delivered_on DESC, line_id DESC) = 1
), entered AS (
    SELECT * FROM asset_metadata
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, token_address
        ORDER BY decimals DESC, provider DESC, id DESC, symbol DESC, name DESC) = 1
)
SELECT blockchain, token_address, coalesce(d.id, e.id) AS id,
       coalesce(d.symbol, e.symbol) AS symbol, coalesce(d.name, e.name) AS name,
       coalesce(d.decimals, e.decimals) AS decimals, coalesce(d.provider, e.provider) AS provider,
       CASE WHEN e.id IS NULL THEN 'inserted' WHEN d.id IS NULL THEN 'kept' ELSE 'replaced' END
           AS action
FROM delivered d
FULL JOIN entered e USING (blockchain, token_address)
