-- One transfer per accepted message.
SELECT 'ethereum' AS blockchain,
       '0x' || right(topics[2], 40) AS from_address,
       '0x' || right(topics[3], 40) AS to_address,
       log ->> 'address' AS token_address,
       list_sum([
           try_cast('0x' || substr(lpad(substr(log ->> 'data', 3), 64, '0'), 8 * i + 1, 8)
                    AS BIGINT) * pow(2, 32 * (7 - i)) FOR i IN range(8)]) AS raw_amount,
       log ->> 'transactionHash' AS transaction_hash,
       try_cast(log ->> 'logIndex' AS BIGINT) AS event_index,
       date_trunc('second', received_at) AS block_timestamp,
       try_cast(log ->> 'blockNumber' AS BIGINT)::DOUBLE AS block_number,
       log ->> 'blockHash' AS block_hash,
       received_at, message_id,
       coalesce((log -> 'removed')::VARCHAR = 'true', false) AS removed
FROM judged_messages
WHERE reason IS NULL
