-- The Transfer logs of tracked tokens whose amount can be loaded.
SELECT file_name, address AS contract_address, block_number, block_timestamp,
       log_index AS event_index, transaction_hash, exact_amount AS token_amount
FROM transfer_logs
WHERE exact_amount > 0
  AND address IN (SELECT token_address FROM asset_metadata WHERE blockchain = 'ethereum')
