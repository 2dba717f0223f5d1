WITH marked AS (
    SELECT *, max(block_timestamp) OVER (
        ORDER BY inserted_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM token_transfers
)
SELECT blockchain, transaction_hash, event_index, inserted_at, block_timestamp, mark,
       CASE WHEN block_timestamp IS NULL THEN 'no_timestamp'
            WHEN block_timestamp = mark THEN 'at_mark' ELSE 'late' END AS cause
FROM marked
WINDOW copies AS (PARTITION BY blockchain, transaction_hash, event_index)
QUALIFY row_number() OVER (copies ORDER BY inserted_at) = 1
    AND bool_and(mark IS NOT NULL AND (block_timestamp > mark) IS NOT TRUE) OVER copies
