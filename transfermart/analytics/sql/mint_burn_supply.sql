WITH daily AS (
    SELECT token_address, day,
           count(*) FILTER (sender = zero) AS mint_count,
           count(*) FILTER (receiver = zero) AS burn_count,
           coalesce(sum(amount) FILTER (sender = zero), 0) AS minted,
           coalesce(sum(amount) FILTER (receiver = zero), 0) AS burned
    FROM (SELECT *, '0x' || repeat('0', 40) AS zero FROM ledger_moves)
    WHERE zero IN (sender, receiver)
    GROUP BY ALL
)
SELECT *, sum(minted - burned) OVER (PARTITION BY token_address ORDER BY day) AS supply_change
FROM daily
