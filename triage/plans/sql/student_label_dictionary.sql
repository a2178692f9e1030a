WITH valid AS (
    SELECT * FROM students
    WHERE skl IS NOT NULL
      AND sst IS NOT NULL AND NOT isnan(sst) AND srt IS NOT NULL AND NOT isnan(srt)
      AND sat IS NOT NULL AND NOT isnan(sat) AND sap IS NOT NULL AND NOT isnan(sap)
      AND sep IS NOT NULL AND NOT isnan(sep)),
counts AS (
    SELECT skl AS label, count(*)::BIGINT AS count FROM valid
    WHERE ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
    GROUP BY skl)
SELECT label, (row_number() OVER (ORDER BY count DESC, label) - 1)::INTEGER AS label_index, count
FROM counts
