SELECT * FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL
