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
    SELECT label, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted,
           sum(tp)::BIGINT AS true_positive
    FROM sides GROUP BY label)
SELECT label, support, predicted, true_positive,
       CASE WHEN predicted > 0 THEN true_positive::DOUBLE / predicted END AS precision,
       CASE WHEN support > 0 THEN true_positive::DOUBLE / support END AS recall,
       2.0 * true_positive / (support + predicted) AS f1
FROM per_class
