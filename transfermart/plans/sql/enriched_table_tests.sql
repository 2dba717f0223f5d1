WITH keys AS (
    SELECT 'raw' AS relation, blockchain, transaction_hash, event_index, count(*) AS copies
    FROM token_transfers GROUP BY ALL
    UNION ALL
    SELECT 'enriched', blockchain, transaction_hash, event_index, count(*)
    FROM valued_events GROUP BY ALL
), counted AS (
    SELECT relation, coalesce(sum(copies), 0)::BIGINT AS rows_checked,
           coalesce(sum(copies) FILTER (blockchain IS NULL), 0) AS not_null_blockchain,
           coalesce(sum(copies) FILTER (transaction_hash IS NULL), 0) AS not_null_transaction_hash,
           coalesce(sum(copies) FILTER (event_index IS NULL), 0) AS not_null_event_index,
           count(*) FILTER (copies > 1) AS unique_key
    FROM (VALUES ('raw'), ('enriched')) r(relation)
    LEFT JOIN keys USING (relation)
    GROUP BY ALL
)
SELECT relation, test_name, rows_checked, failures::BIGINT AS failures, failures = 0 AS passed
FROM (UNPIVOT counted ON * EXCLUDE (relation, rows_checked) INTO NAME test_name VALUE failures)
