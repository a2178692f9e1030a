WITH train AS (
    SELECT v1 FROM messages
    WHERE v1 IS NOT NULL AND v2 IS NOT NULL
      AND ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70),
counts AS (SELECT v1 AS label, count(*)::BIGINT AS count FROM train GROUP BY v1)
SELECT label, (row_number() OVER (ORDER BY count DESC, label) - 1)::INTEGER AS label_index, count
FROM counts
