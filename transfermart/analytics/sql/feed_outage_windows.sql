WITH neighbours AS (
    SELECT blockchain,
           lag(block_timestamp) OVER (PARTITION BY blockchain ORDER BY block_timestamp)
               AS gap_start,
           block_timestamp AS gap_end
    FROM token_transfers
    WHERE block_timestamp IS NOT NULL
)
SELECT *,
       date_diff('second', date_trunc('second', gap_start), date_trunc('second', gap_end))
           AS gap_seconds,
       (SELECT count(DISTINCT block_number) FROM block_headers h
        WHERE h.blockchain = n.blockchain
          AND h.block_timestamp > gap_start AND h.block_timestamp < gap_end) AS block_count
FROM neighbours n
WHERE gap_end > gap_start + INTERVAL 15 MINUTE
