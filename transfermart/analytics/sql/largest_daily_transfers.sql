SELECT blockchain, block_timestamp::DATE AS day,
       row_number() OVER (PARTITION BY blockchain, day
                          ORDER BY amount_usd DESC, transaction_hash, event_index)::INT AS rank,
       transaction_hash, event_index, token_address, from_address, to_address, amount_usd
FROM valued_events
WHERE amount_usd IS NOT NULL
QUALIFY rank <= 10
