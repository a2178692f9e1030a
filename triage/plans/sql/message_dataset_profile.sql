SELECT 'v1' AS column_name, count(v1)::BIGINT AS count, min(v1) AS min, max(v1) AS max FROM messages
UNION ALL SELECT 'v2', count(v2)::BIGINT, min(v2), max(v2) FROM messages
