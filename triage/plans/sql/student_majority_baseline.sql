WITH valid AS (
    SELECT * FROM students
    WHERE skl IS NOT NULL
      AND sst IS NOT NULL AND NOT isnan(sst) AND srt IS NOT NULL AND NOT isnan(srt)
      AND sat IS NOT NULL AND NOT isnan(sat) AND sap IS NOT NULL AND NOT isnan(sap)
      AND sep IS NOT NULL AND NOT isnan(sep)),
sided AS (
    SELECT skl, ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
    FROM valid),
majority AS (
    SELECT skl AS label FROM sided WHERE is_train GROUP BY skl ORDER BY count(*) DESC, skl LIMIT 1),
test AS (SELECT skl FROM sided WHERE NOT is_train),
totals AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE skl = (SELECT label FROM majority)) AS tp FROM test)
SELECT (SELECT label FROM majority) AS majority_label, n::BIGINT AS test_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp::DOUBLE / n) * 2.0 * tp / (tp + n) END AS f1
FROM totals
