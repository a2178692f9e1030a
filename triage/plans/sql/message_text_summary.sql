SELECT 'v1' AS column_name, count(v1)::BIGINT AS count, min(v1) AS min, max(v1) AS max FROM messages
UNION ALL SELECT 'v2', count(v2)::BIGINT, min(v2), max(v2) FROM messages
UNION ALL SELECT '_c2', count(_c2)::BIGINT, min(_c2), max(_c2) FROM messages
UNION ALL SELECT '_c3', count(_c3)::BIGINT, min(_c3), max(_c3) FROM messages
UNION ALL SELECT '_c4', count(_c4)::BIGINT, min(_c4), max(_c4) FROM messages
UNION ALL SELECT 'filter_verdict', count(filter_verdict)::BIGINT, min(filter_verdict), max(filter_verdict) FROM messages
