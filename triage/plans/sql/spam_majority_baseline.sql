WITH sided AS (
    SELECT v1, ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
majority AS (
    SELECT v1 AS label FROM sided WHERE is_train GROUP BY v1 ORDER BY count(*) DESC, v1 LIMIT 1),
test AS (SELECT v1 FROM sided WHERE NOT is_train),
totals AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE v1 = (SELECT label FROM majority)) AS tp FROM test)
SELECT (SELECT label FROM majority) AS majority_label, n::BIGINT AS test_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp::DOUBLE / n) * 2.0 * tp / (tp + n) END AS f1
FROM totals
