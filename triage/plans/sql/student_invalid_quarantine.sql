SELECT record_id, reason FROM (
    SELECT record_id,
           CASE WHEN skl IS NULL THEN 'null_label'
                WHEN sst IS NULL OR srt IS NULL OR sat IS NULL OR sap IS NULL OR sep IS NULL THEN 'null_score'
                WHEN isnan(sst) OR isnan(srt) OR isnan(sat) OR isnan(sap) OR isnan(sep) THEN 'nan_score'
           END AS reason
    FROM students)
WHERE reason IS NOT NULL
