SELECT e.blockchain, transaction_hash, event_index, block_timestamp, e.token_address, raw_amount,
       valid_from, decimals, if(q.hour IS NULL, NULL, raw_amount / pow(10, decimals)) AS amount,
       raw_amount * usd_price / pow(10, decimals) AS amount_usd
FROM earliest_copies e
LEFT JOIN asset_versions v
    ON v.blockchain = e.blockchain AND v.token_address = e.token_address
    AND valid_from <= block_timestamp::DATE
    AND block_timestamp::DATE < coalesce(valid_to, 'infinity')
LEFT JOIN last_quotes q
    ON q.blockchain = e.blockchain AND q.token_address = e.token_address
    AND q.hour = date_trunc('hour', block_timestamp)
