SELECT * FROM students
WHERE skl IS NOT NULL
  AND sst IS NOT NULL AND NOT isnan(sst) AND srt IS NOT NULL AND NOT isnan(srt)
  AND sat IS NOT NULL AND NOT isnan(sat) AND sap IS NOT NULL AND NOT isnan(sap)
  AND sep IS NOT NULL AND NOT isnan(sep)
