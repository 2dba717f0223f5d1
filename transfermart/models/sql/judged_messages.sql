-- Each message with the fields of its log and the reason to reject it, if any.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM log_messages
), fields AS (
    SELECT *, doc -> '$.params.result' AS log,
           CASE WHEN json_type(log -> 'topics') = 'ARRAY' THEN log ->> '$.topics[*]' END AS topics
    FROM parsed
)
SELECT message_id, received_at, message, log, topics, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN json_type(log) IS DISTINCT FROM 'OBJECT' THEN 'not_event'
    WHEN topics[1] IS NULL OR topics[2] IS NULL OR topics[3] IS NULL THEN 'short_topics'
    WHEN topics[1] <> '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
        THEN 'other_event'
    WHEN regexp_full_match(log ->> 'data', '0x[0-9a-fA-F]{1,64}') IS NOT TRUE THEN 'bad_amount'
    WHEN regexp_full_match(log ->> 'blockNumber', '0x[0-9a-fA-F]{1,15}') IS NOT TRUE
        THEN 'bad_block_number'
    WHEN regexp_full_match(log ->> 'logIndex', '0x[0-9a-fA-F]{1,15}') IS NOT TRUE
        THEN 'bad_log_index'
    WHEN (log ->> 'address') IS NULL OR (log ->> 'transactionHash') IS NULL THEN 'missing_field'
END AS reason
FROM fields
