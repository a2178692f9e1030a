SELECT v1, count(*)::BIGINT AS count FROM messages GROUP BY v1
