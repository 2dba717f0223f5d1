SELECT blockchain, lower(token_address) AS token_address, bool_or(entered) AS listed,
       count(response_id) AS request_count, count(quoted_at) AS usable_count,
       count(DISTINCT date_trunc('hour', quoted_at)) AS covered_hours,
       max(quoted_at) AS last_quote_at
FROM (SELECT blockchain, token_address, true AS entered FROM asset_metadata
      UNION ALL BY NAME
      SELECT *, false AS entered FROM judged_responses)
GROUP BY ALL
