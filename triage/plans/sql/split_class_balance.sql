WITH sided AS (
    SELECT v1, CASE WHEN ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                    THEN 'train' ELSE 'test' END AS side
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL)
SELECT side, v1, count(*)::BIGINT AS count FROM sided GROUP BY side, v1
