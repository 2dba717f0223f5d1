-- Each price response with its quote, or the reason why it has none.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM price_responses
), entries AS (
    SELECT *, (doc -> '$.*')[list_position(json_keys(doc), lower(token_address))] AS own,
           CASE WHEN json_type(own) <> 'NULL' THEN own ELSE (doc -> '$.*')[1] END AS entry,
           try_cast(entry -> 'usd' AS DOUBLE) AS usd,
           try_cast(entry -> 'last_updated_at' AS BIGINT) AS seconds
    FROM parsed
)
SELECT response_id, blockchain, token_address, requested_at,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN len(json_keys(doc)) = 0 THEN 'empty'
        WHEN (json_type(entry -> 'usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(usd)
              AND json_type(entry -> 'last_updated_at') IN ('BIGINT', 'UBIGINT')
              AND seconds BETWEEN 0 AND 253402300799) IS NOT TRUE THEN 'incomplete'
    END AS reason,
    CASE WHEN reason IS NULL THEN usd END AS usd_price,
    CASE WHEN reason IS NULL THEN make_timestamp(seconds * 1000000) END AS quoted_at
FROM entries
