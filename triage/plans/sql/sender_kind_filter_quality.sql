WITH rows_ AS (
    SELECT m.sender_id, s.kind, m.v1, m.filter_verdict
    FROM messages m JOIN senders s ON s.sender_id = m.sender_id),
summary AS (
    SELECT kind, count(DISTINCT sender_id)::BIGINT AS senders, count(*)::BIGINT AS messages,
           count(*) FILTER (WHERE v1 = 'spam')::DOUBLE / count(v1) AS spam_share
    FROM rows_ GROUP BY kind),
pairs AS (
    SELECT kind, v1 AS actual, filter_verdict AS predicted, count(*) AS n
    FROM rows_ WHERE v1 IS NOT NULL AND filter_verdict IS NOT NULL GROUP BY kind, v1, filter_verdict),
sides AS (
    SELECT kind, actual AS label, n AS support, 0 AS predicted,
           CASE WHEN actual = predicted THEN n ELSE 0 END AS tp FROM pairs
    UNION ALL
    SELECT kind, predicted, 0, n, 0 FROM pairs),
per_class AS (
    SELECT kind, label, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp
    FROM sides GROUP BY kind, label),
f1 AS (
    SELECT kind, sum(CASE WHEN support > 0 THEN support * 2.0 * tp / (support + predicted) END)
                 / sum(support) AS f1
    FROM per_class GROUP BY kind)
SELECT s.kind, s.senders, s.messages, s.spam_share, coalesce(f.f1, 0.0) AS filter_f1
FROM summary s LEFT JOIN f1 f ON f.kind = s.kind
