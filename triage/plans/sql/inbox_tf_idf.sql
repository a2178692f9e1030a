WITH labelled AS (
    SELECT row_number() OVER () AS rid, msg_id, v2 FROM messages
    WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70),
train_terms AS (SELECT rid, unnest(list_filter(CASE WHEN v2 = '' THEN [''] WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, t))) AS token FROM labelled),
inbox_rows AS (SELECT row_number() OVER () AS rid, msg_id, body FROM inbox WHERE body IS NOT NULL),
inbox_terms AS (SELECT rid, msg_id, unnest(list_filter(CASE WHEN body = '' THEN [''] WHEN rtrim(body, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(lower(rtrim(body, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, t))) AS token FROM inbox_rows),
distinct_terms AS (SELECT token FROM train_terms UNION SELECT token FROM inbox_terms),
{{MURMUR3_TERM_BUCKET}},
m AS (SELECT count(*) AS m FROM labelled),
doc_freq AS (
    SELECT b.bucket, count(DISTINCT t.rid) AS df
    FROM train_terms t JOIN term_bucket b ON b.token = t.token GROUP BY b.bucket),
counts AS (
    SELECT t.rid, t.msg_id, b.bucket, count(*) AS c
    FROM inbox_terms t JOIN term_bucket b ON b.token = t.token GROUP BY t.rid, t.msg_id, b.bucket)
SELECT c.msg_id, c.bucket, c.c * ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS weight
FROM counts c CROSS JOIN m LEFT JOIN doc_freq d ON d.bucket = c.bucket
