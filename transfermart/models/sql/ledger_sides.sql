-- Each move for its sender and for its receiver; a self-transfer counts once.
SELECT token_address, sender AS holder, day, 0 AS received, amount AS sent, 1 AS moves
FROM ledger_moves
UNION ALL
SELECT token_address, receiver, day, amount, 0, (sender <> receiver)::INT
FROM ledger_moves
