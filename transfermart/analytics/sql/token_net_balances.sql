SELECT token_address, holder, sum(received) AS received, sum(sent) AS sent,
       sum(received) - sum(sent) AS balance, sum(moves)::BIGINT AS move_count
FROM ledger_sides
GROUP BY ALL
