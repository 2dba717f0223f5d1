SELECT blockchain, from_address, to_address, token_address, raw_amount, transaction_hash,
       event_index, block_timestamp, block_number, block_hash
FROM message_transfers
