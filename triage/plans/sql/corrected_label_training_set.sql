WITH current AS (
    SELECT msg_id, label FROM (
        SELECT msg_id, label,
               row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM label_reports WHERE label IS NOT NULL)
    WHERE rn = 1)
SELECT m.msg_id, m.v2, m.v1, coalesce(c.label, m.v1) AS label,
       CASE WHEN c.label IS NOT NULL THEN 'report' ELSE 'export' END AS label_source
FROM messages m LEFT JOIN current c ON m.msg_id = c.msg_id
WHERE m.v2 IS NOT NULL AND coalesce(c.label, m.v1) IS NOT NULL
