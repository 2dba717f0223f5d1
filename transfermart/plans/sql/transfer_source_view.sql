SELECT * EXCLUDE (inserted_at)
FROM token_transfers
