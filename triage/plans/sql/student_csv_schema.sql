SELECT position::INTEGER AS position, column_name, data_type
FROM (SELECT unnest(['record_id', 'cohort', 'sst', 'srt', 'sat', 'sap', 'sep', 'skl', 'recorded_at']) AS column_name,
             unnest(['bigint', 'string', 'double', 'double', 'double', 'double', 'double', 'string', 'timestamp']) AS data_type,
             unnest(range(1, 10)) AS position
      FROM (SELECT 1 FROM students LIMIT 1))
