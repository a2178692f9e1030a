SELECT skl, 'sst' AS column_name, count(sst)::BIGINT AS count, avg(sst) AS mean, stddev_samp(sst) AS stddev, min(sst) AS min, max(sst) AS max FROM students GROUP BY skl
UNION ALL SELECT skl, 'srt', count(srt)::BIGINT, avg(srt), stddev_samp(srt), min(srt), max(srt) FROM students GROUP BY skl
UNION ALL SELECT skl, 'sat', count(sat)::BIGINT, avg(sat), stddev_samp(sat), min(sat), max(sat) FROM students GROUP BY skl
UNION ALL SELECT skl, 'sap', count(sap)::BIGINT, avg(sap), stddev_samp(sap), min(sap), max(sap) FROM students GROUP BY skl
UNION ALL SELECT skl, 'sep', count(sep)::BIGINT, avg(sep), stddev_samp(sep), min(sep), max(sep) FROM students GROUP BY skl
