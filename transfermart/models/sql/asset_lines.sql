-- The valid lines of the metadata deliveries.
WITH split AS (
    SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line, '"(?:[^"]|"")+"|[^",]+')] AS fields
    FROM asset_csv_lines
    WHERE regexp_full_match(line, '("([^"]|"")+"|[^",]+)(,("([^"]|"")+"|[^",]+)){6}')
)
SELECT line_id, delivered_on, fields[4] AS blockchain, fields[5] AS token_address,
       fields[1] AS id, fields[2] AS symbol, fields[3] AS name,
       try_cast(fields[6] AS INT) AS decimals, fields[7] AS provider
FROM split
WHERE regexp_full_match(fields[6], '[0-9]{1,2}')
