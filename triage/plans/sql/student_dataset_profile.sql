SELECT 'record_id' AS column_name, count(record_id)::BIGINT AS count, avg(record_id - (SELECT min(record_id) FROM students)) + (SELECT min(record_id) FROM students) AS mean, stddev_samp((record_id - (SELECT min(record_id) FROM students))::DOUBLE) AS stddev, min(record_id)::DOUBLE AS min, max(record_id)::DOUBLE AS max FROM students
UNION ALL SELECT 'sst', count(sst)::BIGINT, avg(sst), stddev_samp(sst), min(sst), max(sst) FROM students
UNION ALL SELECT 'srt', count(srt)::BIGINT, avg(srt), stddev_samp(srt), min(srt), max(srt) FROM students
UNION ALL SELECT 'sat', count(sat)::BIGINT, avg(sat), stddev_samp(sat), min(sat), max(sat) FROM students
UNION ALL SELECT 'sap', count(sap)::BIGINT, avg(sap), stddev_samp(sap), min(sap), max(sap) FROM students
UNION ALL SELECT 'sep', count(sep)::BIGINT, avg(sep), stddev_samp(sep), min(sep), max(sep) FROM students
