WITH moved AS (
    SELECT *, lower(token_address) AS token, lower(from_address) AS sender,
           lower(to_address) AS receiver
    FROM earliest_copies
    WHERE raw_amount > 0 AND sender <> receiver
      AND '0x' || repeat('0', 40) NOT IN (sender, receiver)
)
SELECT e.blockchain, e.transaction_hash, e.event_index, e.block_timestamp,
       r.transaction_hash AS return_hash, r.event_index AS return_index,
       r.block_timestamp AS returned_at
FROM moved e
JOIN moved r
    ON r.blockchain = e.blockchain AND r.token = e.token AND r.raw_amount = e.raw_amount
    AND r.sender = e.receiver AND r.receiver = e.sender AND r.transaction_hash <> e.transaction_hash
    AND r.block_timestamp > e.block_timestamp
    AND r.block_timestamp <= e.block_timestamp + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY e.blockchain, e.transaction_hash, e.event_index
    ORDER BY r.block_timestamp, r.transaction_hash, r.event_index) = 1
