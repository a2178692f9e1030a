WITH once AS (SELECT DISTINCT sender_id, msg_id, received_at FROM messages),
gaps AS (
    SELECT *, received_at - lag(received_at) OVER w >= INTERVAL 10 MINUTES AS after_pause
    FROM once WINDOW w AS (PARTITION BY sender_id ORDER BY received_at, msg_id)),
numbered AS (
    SELECT *, sum(CASE WHEN after_pause THEN 1 ELSE 0 END) OVER (PARTITION BY sender_id ORDER BY received_at, msg_id) AS burst
    FROM gaps)
SELECT sender_id, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*)::BIGINT AS messages
FROM numbered GROUP BY sender_id, burst
