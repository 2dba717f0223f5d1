-- The transactions whose first sender gives one token and gets one other.
WITH legs AS (
    SELECT blockchain, transaction_hash, lower(token_address) AS token, raw_amount,
           arg_min(lower(from_address), event_index)
               OVER (PARTITION BY blockchain, transaction_hash) AS trader,
           lower(from_address) = trader AS sold, lower(to_address) = trader AS bought
    FROM earliest_copies
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND raw_amount > 0
)
SELECT blockchain, transaction_hash, trader,
       min(token) FILTER (sold) AS sold_token, sum(raw_amount) FILTER (sold) AS sold_raw,
       min(token) FILTER (bought) AS bought_token, sum(raw_amount) FILTER (bought) AS bought_raw,
       count(*) AS leg_count
FROM legs
WHERE trader <> '0x' || repeat('0', 40)
GROUP BY ALL
HAVING count(DISTINCT token) FILTER (sold) = 1 AND count(DISTINCT token) FILTER (bought) = 1
   AND sold_token <> bought_token
