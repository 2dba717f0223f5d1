WITH feed AS (
    SELECT * FROM earliest_copies WHERE blockchain = 'ethereum'
), archive AS (
    SELECT transaction_hash, log_index AS event_index, max(word_amount) AS archive_amount
    FROM transfer_logs
    WHERE is_word AND transaction_hash IS NOT NULL AND log_index IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_hash, event_index,
       CASE WHEN blockchain IS NULL THEN 'missing_in_feed'
            WHEN archive_amount IS NULL THEN 'missing_in_archive'
            WHEN raw_amount IS NULL OR abs(raw_amount - archive_amount) > 1e-9 * archive_amount
                THEN 'amount_differs' END AS status,
       raw_amount AS feed_amount, archive_amount
FROM feed
FULL JOIN archive USING (transaction_hash, event_index)
WHERE status IS NOT NULL
