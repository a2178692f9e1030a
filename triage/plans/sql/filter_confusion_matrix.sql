SELECT v1 AS actual, filter_verdict AS predicted, count(*)::BIGINT AS count
FROM messages GROUP BY v1, filter_verdict
