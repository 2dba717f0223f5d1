WITH medians AS (
    SELECT blockchain, token_address,
           list(raw_amount ORDER BY raw_amount)[(count(*) + 1) // 2] AS median_raw
    FROM earliest_copies
    WHERE raw_amount > 0
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT blockchain, transaction_hash, event_index, token_address, raw_amount, median_raw,
       raw_amount / median_raw AS ratio
FROM earliest_copies
JOIN medians USING (blockchain, token_address)
WHERE raw_amount > 100 * median_raw
