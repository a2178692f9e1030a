WITH valid AS (
    SELECT * FROM students
    WHERE skl IS NOT NULL
      AND sst IS NOT NULL AND NOT isnan(sst) AND srt IS NOT NULL AND NOT isnan(srt)
      AND sat IS NOT NULL AND NOT isnan(sat) AND sap IS NOT NULL AND NOT isnan(sap)
      AND sep IS NOT NULL AND NOT isnan(sep)),
sided AS (
    SELECT *, ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
    FROM valid),
dictionary AS (
    SELECT label, (row_number() OVER (ORDER BY count DESC, label) - 1)::INTEGER AS label_index
    FROM (SELECT skl AS label, count(*) AS count FROM sided WHERE is_train GROUP BY skl))
SELECT s.record_id, s.skl, d.label_index, d.label AS decoded
FROM sided s JOIN dictionary d ON s.skl = d.label
WHERE NOT s.is_train
