WITH per_sender AS (
    SELECT sender_id, count(*)::BIGINT AS messages, count(*) FILTER (WHERE v1 = 'spam')::BIGINT AS spam_rows
    FROM messages GROUP BY sender_id),
top AS (SELECT * FROM per_sender ORDER BY messages DESC, sender_id LIMIT 10)
SELECT t.sender_id, s.kind, t.messages,
       t.messages::DOUBLE / (SELECT sum(messages) FROM per_sender) AS share, t.spam_rows
FROM top t LEFT JOIN senders s ON s.sender_id = t.sender_id
