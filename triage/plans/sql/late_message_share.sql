WITH d AS (
    SELECT v1, sent_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM messages)
SELECT v1, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE sent_at IS NULL)::BIGINT AS missing_sent_at,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_rows,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS skewed_rows,
       (count(*) FILTER (WHERE delay > 3600))::DOUBLE / count(*) AS late_share,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY v1
