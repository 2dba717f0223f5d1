WITH kinds AS (
    SELECT lower(address) AS party, min(kind) AS kind
    FROM address_labels
    WHERE kind IN ('eoa', 'dapp') AND party <> '0x' || repeat('0', 40)
    GROUP BY party
    HAVING count(DISTINCT kind) = 1
    UNION ALL
    SELECT '0x' || repeat('0', 40), 'supply'
)
SELECT blockchain, block_timestamp::DATE AS day, coalesce(s.kind, 'unknown') AS sender_kind,
       coalesce(r.kind, 'unknown') AS receiver_kind, count(*) AS event_count,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM valued_events
LEFT JOIN kinds s ON s.party = lower(from_address)
LEFT JOIN kinds r ON r.party = lower(to_address)
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
