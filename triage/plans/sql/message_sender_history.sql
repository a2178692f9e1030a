WITH labelled AS (
    SELECT DISTINCT msg_id, sender_id, received_at, lower(regexp_replace(v1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS class,
           CASE WHEN ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS side
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
known AS (SELECT * FROM labelled WHERE class IN ('spam', 'ham'))
SELECT m.msg_id, m.side, count(e.msg_id) FILTER (e.class = 'spam')::BIGINT AS earlier_spam, count(e.msg_id) FILTER (e.class = 'ham')::BIGINT AS earlier_ham
FROM known m LEFT JOIN known e ON e.sender_id = m.sender_id AND e.side = 'train' AND e.received_at < m.received_at
GROUP BY m.msg_id, m.side
