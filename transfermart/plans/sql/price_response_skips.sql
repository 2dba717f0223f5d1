SELECT response_id, blockchain, token_address, requested_at, reason
FROM judged_responses
WHERE reason IS NOT NULL
