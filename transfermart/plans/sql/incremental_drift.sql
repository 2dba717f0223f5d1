SELECT blockchain, r.block_timestamp::DATE AS day,
       CASE WHEN s.inserted_at IS NULL THEN 'missing'
            WHEN s.inserted_at <> r.inserted_at THEN 'other_copy'
            WHEN s.amount_usd IS DISTINCT FROM r.amount_usd THEN 'revalued' END AS drift,
       count(*) AS event_count, coalesce(sum(s.amount_usd), 0) AS stored_usd,
       coalesce(sum(r.amount_usd), 0) AS rebuilt_usd
FROM valued_events r
LEFT JOIN (SELECT * FROM incremental_results WHERE lookback_hours = 0) s
    USING (blockchain, transaction_hash, event_index)
WHERE drift IS NOT NULL
GROUP BY ALL
