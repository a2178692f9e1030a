WITH plain AS (
    SELECT DISTINCT msg_id, 'export' AS source, v1 AS label FROM messages
    UNION ALL SELECT DISTINCT msg_id, 'filter', filter_verdict FROM messages
    UNION ALL SELECT msg_id, source, label FROM (
        SELECT msg_id, 'reporter:' || reporter AS source, label, row_number() OVER (PARTITION BY msg_id, reporter ORDER BY reported_at DESC, report_id DESC) AS place
        FROM label_reports WHERE lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IN ('spam', 'ham'))
    WHERE place = 1),
labels AS (
    SELECT msg_id, source, lower(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM plain),
pairs AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*)::BIGINT AS messages, count(*) FILTER (a.label = b.label)::BIGINT AS agreed,
           avg((a.label = 'spam')::INT) AS a_spam, avg((b.label = 'spam')::INT) AS b_spam
    FROM labels a JOIN labels b ON a.msg_id = b.msg_id AND a.source < b.source
    WHERE a.label IN ('spam', 'ham') AND b.label IN ('spam', 'ham')
    GROUP BY ALL),
shares AS (SELECT *, agreed / messages AS o, a_spam * b_spam + (1 - a_spam) * (1 - b_spam) AS e FROM pairs)
SELECT source_a, source_b, messages, agreed, CASE WHEN e < 1 THEN (o - e) / (1 - e) END AS kappa FROM shares
