SELECT blockchain, lower(token_address) AS token_address, usd_price, quoted_at,
       count(*) OVER token AS response_count
FROM judged_responses r
WHERE reason IS NULL
WINDOW token AS (PARTITION BY blockchain, lower(r.token_address))
QUALIFY row_number() OVER (token ORDER BY quoted_at DESC, requested_at DESC, response_id DESC) = 1
