WITH marked AS (
    SELECT *, max(block_timestamp) OVER (
        ORDER BY inserted_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM token_transfers
), judged AS (
    SELECT blockchain, transaction_hash, event_index, lookback_hours,
           bool_or(mark IS NULL OR block_timestamp > mark - to_hours(lookback_hours)) AS taken
    FROM marked, (VALUES (0), (1), (6), (12), (24), (48), (96), (168)) l(lookback_hours)
    GROUP BY ALL
)
SELECT blockchain, lookback_hours, count(*) AS event_count,
       count(*) FILTER (taken IS NOT TRUE) AS missed_count,
       missed_count / event_count AS missed_share
FROM judged
GROUP BY blockchain, lookback_hours
