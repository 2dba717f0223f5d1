-- The positive balances, without the zero address.
SELECT token_address, holder, sum(received - sent) AS balance
FROM ledger_sides
WHERE holder <> '0x' || repeat('0', 40)
GROUP BY ALL
HAVING balance > 0
