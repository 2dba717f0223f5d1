-- The valid lines of the price histories.
WITH split AS (
    SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line, '"(?:[^"]|"")+"|[^",]+')] AS fields
    FROM price_csv_lines
    WHERE regexp_full_match(line, '("([^"]|"")+"|[^",]+)(,("([^"]|"")+"|[^",]+)){3}')
)
SELECT line_id, provider, fields[1] AS blockchain, fields[2] AS token_address,
       try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS timestamp,
       try_cast(fields[4] AS DOUBLE) AS usd_price
FROM split
WHERE strftime(timestamp, '%Y-%m-%d %H:%M:%S') = fields[3] AND isfinite(usd_price)
  AND regexp_full_match(fields[4], '([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
