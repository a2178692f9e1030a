SELECT msg_id, label, reported_at, report_id, reporter FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM label_reports WHERE label IS NOT NULL)
WHERE rn = 1
