WITH tested AS (
    SELECT 'token_transfers' AS table_name, blockchain, token_address,
           [blockchain, transaction_hash, event_index::VARCHAR] AS key,
           from_address IS NULL OR to_address IS NULL OR raw_amount IS NULL
               OR block_timestamp IS NULL OR block_number IS NULL OR block_hash IS NULL AS has_null,
           [token_address, from_address, to_address] AS addresses, raw_amount < 0 AS bad_number
    FROM token_transfers
    UNION ALL
    SELECT 'token_prices', blockchain, token_address,
           [blockchain, token_address, timestamp::VARCHAR],
           usd_price IS NULL OR inserted_at IS NULL, [token_address], usd_price <= 0
    FROM token_prices
    UNION ALL
    SELECT 'asset_metadata', blockchain, token_address, [blockchain, token_address],
           false, [token_address], decimals NOT BETWEEN 0 AND 36
    FROM asset_metadata
), flagged AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, key) > 1 AS repeated,
           NOT EXISTS (SELECT 1 FROM asset_metadata m
                       WHERE m.blockchain = t.blockchain AND m.token_address = t.token_address)
               AS unlisted,
           list_bool_or([NOT regexp_full_match(a, '0x[0-9a-f]{40}') FOR a IN addresses])
               AS malformed
    FROM tested t
), counted AS (
    SELECT table_name, count(key) AS rows_checked,
           count(DISTINCT key) FILTER (repeated) AS duplicate_key,
           count(*) FILTER (has_null) AS null_value,
           count(*) FILTER (unlisted) AS unknown_token,
           count(*) FILTER (malformed) AS bad_address,
           count(*) FILTER (flagged.bad_number) AS bad_number
    FROM (VALUES ('token_transfers'), ('token_prices'), ('asset_metadata')) t(table_name)
    LEFT JOIN flagged USING (table_name)
    GROUP BY ALL
)
SELECT table_name, test_name, rows_checked, failures, failures = 0 AS passed
FROM (UNPIVOT counted ON * EXCLUDE (table_name, rows_checked) INTO NAME test_name VALUE failures)
