-- Each event with the price of its hour.
SELECT e.*, q.usd_price, e.raw_amount / u.unit AS amount,
       e.raw_amount * q.usd_price / u.unit AS amount_usd
FROM earliest_copies e
LEFT JOIN last_quotes q
    ON q.blockchain = e.blockchain AND q.token_address = e.token_address
    AND q.hour = date_trunc('hour', e.block_timestamp)
LEFT JOIN token_units u ON u.blockchain = q.blockchain AND u.token_address = q.token_address
