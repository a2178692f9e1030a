WITH sided AS (
    SELECT v2, CASE WHEN ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                    THEN 'train' ELSE 'test' END AS side
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL)
SELECT v2, count(*) FILTER (WHERE side = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE side = 'test')::BIGINT AS test_rows
FROM sided GROUP BY v2
HAVING count(*) FILTER (WHERE side = 'train') > 0 AND count(*) FILTER (WHERE side = 'test') > 0
