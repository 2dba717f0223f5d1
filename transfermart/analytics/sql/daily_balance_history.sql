SELECT *, sum(net_change) OVER by_day AS closing_balance, lead(day) OVER by_day AS next_day
FROM (SELECT token_address, holder, day, sum(received - sent) AS net_change
      FROM ledger_sides GROUP BY ALL)
WINDOW by_day AS (PARTITION BY token_address, holder ORDER BY day)
