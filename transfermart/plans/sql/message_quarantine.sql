SELECT message_id, received_at, reason, message
FROM judged_messages
WHERE reason IS NOT NULL
