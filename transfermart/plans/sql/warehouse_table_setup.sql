WITH cells AS (
    SELECT 'asset_metadata' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM asset_metadata)
          ON * EXCLUDE (row_count) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'token_prices', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM token_prices)
          ON * EXCLUDE (row_count) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'token_transfers', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM token_transfers)
          ON * EXCLUDE (row_count) INTO NAME column_name VALUE filled)
)
SELECT table_name, column_name,
       CASE table_name
           WHEN 'token_transfers'
               THEN column_name IN ('blockchain', 'transaction_hash', 'event_index')
           ELSE column_name IN ('blockchain', 'token_address', 'timestamp')
       END AS is_key,
       is_key OR table_name = 'asset_metadata'
           OR (table_name = 'token_transfers' AND column_name IN ('token_address', 'inserted_at'))
           AS is_required,
       row_count, row_count - filled AS null_count
FROM cells
