WITH pairs AS (
    SELECT blockchain, address, counterparty, count(*) FILTER (sends) AS sent_count,
           count(*) FILTER (NOT sends) AS received_count
    FROM (SELECT blockchain, lower(from_address) AS address, lower(to_address) AS counterparty,
                 true AS sends
          FROM earliest_copies
          UNION ALL
          SELECT blockchain, lower(to_address), lower(from_address), false FROM earliest_copies)
    WHERE address <> counterparty
    GROUP BY ALL
)
SELECT blockchain, address,
       row_number() OVER (own ORDER BY sent_count + received_count DESC, counterparty)::INT AS rank,
       counterparty, sent_count, received_count, count(*) OVER own AS counterparty_count
FROM pairs
WINDOW own AS (PARTITION BY blockchain, address)
QUALIFY rank <= 3
