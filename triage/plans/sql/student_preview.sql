SELECT * FROM students ORDER BY record_id LIMIT 20
