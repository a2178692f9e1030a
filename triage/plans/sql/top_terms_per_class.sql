WITH tokenized AS (
    SELECT v1,
           CASE WHEN v2 = '' THEN ['']
                WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
                                           '[ \t\n\x0B\f\r]') END AS tokens
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
per_row AS (
    SELECT v1, unnest(list_distinct(list_filter(tokens, lambda t: t <> '' AND NOT list_contains({{STOP_WORDS}}, t)))) AS token
    FROM tokenized),
counted AS (SELECT v1, token, count(*)::BIGINT AS doc_freq FROM per_row GROUP BY v1, token),
ranked AS (
    SELECT v1, (row_number() OVER (PARTITION BY v1 ORDER BY doc_freq DESC, token))::INTEGER AS rank,
           token, doc_freq
    FROM counted)
SELECT * FROM ranked WHERE rank <= 20
