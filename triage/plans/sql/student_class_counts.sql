SELECT skl, count(*)::BIGINT AS count FROM students GROUP BY skl
