-- The enriched table after three incremental runs, without and with a lookback.
WITH runs AS (
    SELECT *
    FROM (VALUES (1, TIMESTAMP '2025-03-06'), (2, TIMESTAMP '2025-03-11'),
                 (3, TIMESTAMP 'infinity')) r(run, cutoff),
         (VALUES (0), (48)) l(lookback_hours)
), seen AS (
    SELECT *, row_number() OVER (
        PARTITION BY lookback_hours, run, blockchain, transaction_hash, event_index
        ORDER BY block_timestamp NULLS LAST, inserted_at) AS copy
    FROM token_transfers JOIN runs ON inserted_at < cutoff
), after_first AS (
    SELECT * FROM seen WHERE run = 1 AND copy = 1
), after_second AS (
    SELECT * FROM (
        SELECT * FROM after_first
        UNION ALL
        SELECT * FROM seen s
        WHERE run = 2 AND (
            SELECT max(block_timestamp) IS NULL
                OR s.block_timestamp > max(block_timestamp) - to_hours(s.lookback_hours)
            FROM after_first t WHERE t.lookback_hours = s.lookback_hours))
    QUALIFY row_number() OVER (
        PARTITION BY lookback_hours, blockchain, transaction_hash, event_index
        ORDER BY run DESC, copy) = 1
), after_third AS (
    SELECT * FROM (
        SELECT * FROM after_second
        UNION ALL
        SELECT * FROM seen s
        WHERE run = 3 AND (
            SELECT max(block_timestamp) IS NULL
                OR s.block_timestamp > max(block_timestamp) - to_hours(s.lookback_hours)
            FROM after_second t WHERE t.lookback_hours = s.lookback_hours))
    QUALIFY row_number() OVER (
        PARTITION BY lookback_hours, blockchain, transaction_hash, event_index
        ORDER BY run DESC, copy) = 1
)
SELECT e.*, e.raw_amount / u.unit AS amount, e.raw_amount * p.usd_price / u.unit AS amount_usd
FROM after_third e
LEFT JOIN token_prices p
    ON p.blockchain = e.blockchain AND p.token_address = e.token_address
    AND date_trunc('hour', p.timestamp) = date_trunc('hour', e.block_timestamp)
    AND coalesce(p.inserted_at, TIMESTAMP '-infinity') < e.cutoff
LEFT JOIN token_units u ON u.blockchain = p.blockchain AND u.token_address = p.token_address
QUALIFY row_number() OVER (
    PARTITION BY e.lookback_hours, e.blockchain, e.transaction_hash, e.event_index
    ORDER BY p.timestamp DESC, p.inserted_at DESC NULLS LAST, p.usd_price DESC NULLS LAST) = 1
