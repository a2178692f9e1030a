SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, v1, count(*)::BIGINT AS count
FROM messages GROUP BY ALL
