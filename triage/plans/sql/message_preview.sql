SELECT * FROM messages ORDER BY msg_id LIMIT 20
