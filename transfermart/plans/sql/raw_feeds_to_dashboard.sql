WITH taken AS (
    SELECT *
    FROM (SELECT *, false AS is_live FROM token_transfers
          UNION ALL BY NAME
          SELECT *, received_at AS inserted_at, true AS is_live FROM message_transfers)
    WHERE (SELECT max(block_timestamp) FROM valued_events) IS NULL
       OR block_timestamp > (SELECT max(block_timestamp) FROM valued_events)
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, transaction_hash, event_index
        ORDER BY block_timestamp NULLS LAST, is_live, inserted_at, message_id) = 1
), quotes AS (
    SELECT *, date_trunc('hour', timestamp) AS hour
    FROM (SELECT * FROM token_prices
          UNION ALL
          SELECT blockchain, token_address, quoted_at, usd_price, date_trunc('second', requested_at)
          FROM judged_responses WHERE reason IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, token_address, hour
        ORDER BY timestamp DESC, inserted_at DESC NULLS LAST, usd_price DESC NULLS LAST) = 1
), final AS (
    SELECT date_trunc('hour', block_timestamp) AS hour, transaction_hash, amount_usd
    FROM valued_events ANTI JOIN taken USING (blockchain, transaction_hash, event_index)
    UNION ALL
    SELECT hour, transaction_hash, raw_amount * usd_price / unit
    FROM (SELECT *, date_trunc('hour', block_timestamp) AS hour FROM taken)
    LEFT JOIN quotes USING (blockchain, token_address, hour)
    LEFT JOIN token_units USING (blockchain, token_address)
)
SELECT hour AS block_timestamp, coalesce(sum(amount_usd), 0) AS total_usd,
       count(DISTINCT transaction_hash) AS transaction_count
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM final)
LEFT JOIN final USING (hour)
GROUP BY hour
