WITH pairs AS (
    SELECT v1 AS actual, filter_verdict AS predicted, count(*) AS n
    FROM messages WHERE v1 IS NOT NULL AND filter_verdict IS NOT NULL
    GROUP BY v1, filter_verdict),
sides AS (
    SELECT actual AS label, n AS support, 0 AS predicted,
           CASE WHEN actual = predicted THEN n ELSE 0 END AS tp FROM pairs
    UNION ALL
    SELECT predicted AS label, 0 AS support, n AS predicted, 0 AS tp FROM pairs),
per_class AS (
    SELECT label, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp
    FROM sides GROUP BY label)
SELECT coalesce(sum(support), 0)::BIGINT AS rows,
       coalesce(sum(CASE WHEN support > 0 THEN support * 2.0 * tp / (support + predicted) END)
                / sum(support), 0.0) AS f1
FROM per_class
