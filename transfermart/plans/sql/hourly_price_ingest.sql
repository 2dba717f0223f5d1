SELECT blockchain, token_address, quoted_at AS timestamp, usd_price,
       date_trunc('second', requested_at) AS inserted_at
FROM judged_responses
WHERE reason IS NULL
