WITH m AS (
    SELECT v1 AS label, CASE WHEN ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                             THEN 'train' ELSE 'test' END AS side
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
s AS (
    SELECT skl AS label, CASE WHEN ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                              THEN 'train' ELSE 'test' END AS side
    FROM students
    WHERE skl IS NOT NULL
      AND sst IS NOT NULL AND NOT isnan(sst) AND srt IS NOT NULL AND NOT isnan(srt)
      AND sat IS NOT NULL AND NOT isnan(sat) AND sap IS NOT NULL AND NOT isnan(sap)
      AND sep IS NOT NULL AND NOT isnan(sep))
SELECT 'messages' AS dataset, label, count(*)::BIGINT AS test_rows FROM m
WHERE side = 'test' AND label NOT IN (SELECT label FROM m WHERE side = 'train') GROUP BY label
UNION ALL
SELECT 'students', label, count(*)::BIGINT FROM s
WHERE side = 'test' AND label NOT IN (SELECT label FROM s WHERE side = 'train') GROUP BY label
