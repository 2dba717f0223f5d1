SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash, event_index,
       from_address, to_address, token_address, raw_amount, amount, amount_usd
FROM valued_events
