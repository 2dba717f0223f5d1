-- The archive's fungible transfers, once each.
SELECT lower(address) AS token_address,
       lower('0x' || right(topics[2], 40)) AS sender,
       lower('0x' || right(topics[3], 40)) AS receiver,
       block_timestamp::DATE AS day, exact_amount AS amount
FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM transfer_logs)
WHERE address IS NOT NULL AND block_timestamp IS NOT NULL
  AND len(topics) = 3 AND list_count(topics) = 3
  AND exact_amount < 10000000000000000000000000000
