WITH labelled AS (
    SELECT row_number() OVER () AS rid, msg_id, v2, ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
all_terms AS (SELECT rid, msg_id, is_train, unnest(list_filter(CASE WHEN v2 = '' THEN [''] WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, t))) AS token FROM labelled),
distinct_terms AS (SELECT DISTINCT token FROM all_terms),
{{MURMUR3_TERM_BUCKET}},
m AS (SELECT count(*) AS m FROM labelled WHERE is_train),
doc_freq AS (
    SELECT b.bucket, count(DISTINCT t.rid) AS df
    FROM all_terms t JOIN term_bucket b ON b.token = t.token WHERE t.is_train GROUP BY b.bucket),
counts AS (
    SELECT t.rid, t.msg_id, b.bucket, count(*) AS c
    FROM all_terms t JOIN term_bucket b ON b.token = t.token WHERE NOT t.is_train
    GROUP BY t.rid, t.msg_id, b.bucket)
SELECT c.msg_id, c.bucket, c.c * ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS weight
FROM counts c CROSS JOIN m LEFT JOIN doc_freq d ON d.bucket = c.bucket
