WITH copies AS (
    SELECT t.*,
           EXISTS (SELECT 1 FROM block_headers h
                   WHERE h.blockchain = t.blockchain AND h.block_number = t.block_number
                     AND h.block_hash <> t.block_hash) AS orphaned,
           row_number() OVER (
               PARTITION BY blockchain, transaction_hash, event_index
               ORDER BY block_timestamp NULLS LAST, inserted_at) AS copy
    FROM token_transfers t
), successors AS (
    SELECT * FROM copies WHERE NOT orphaned
    QUALIFY copy = min(copy) OVER (PARTITION BY blockchain, transaction_hash, event_index)
)
SELECT blockchain, transaction_hash, event_index,
       CASE WHEN s.copy IS NULL THEN 'deleted' ELSE 'replaced' END AS action,
       e.block_hash AS old_block_hash, s.block_hash AS new_block_hash,
       s.block_timestamp AS new_block_timestamp
FROM copies e
LEFT JOIN successors s USING (blockchain, transaction_hash, event_index)
WHERE e.copy = 1 AND e.orphaned
