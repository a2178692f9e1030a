WITH tokenized AS (
    SELECT v1, v2,
           CASE WHEN v2 = '' THEN 1
                WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 0
                ELSE len(regexp_split_to_array(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                               '[ \t\n\x0B\f\r]')) END AS n_tokens
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL)
SELECT v1, count(*)::BIGINT AS messages, avg(length(v2)) AS mean_chars,
       max(length(v2))::INTEGER AS max_chars, avg(n_tokens) AS mean_tokens
FROM tokenized GROUP BY v1
