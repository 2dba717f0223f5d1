-- The last quote of each token and hour, whatever the case of its address.
SELECT blockchain, lower(token_address) AS token_address, hour, usd_price
FROM last_quotes q
QUALIFY row_number() OVER (
    PARTITION BY blockchain, lower(q.token_address), hour
    ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST) = 1
