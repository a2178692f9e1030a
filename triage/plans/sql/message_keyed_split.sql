SELECT msg_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM messages
