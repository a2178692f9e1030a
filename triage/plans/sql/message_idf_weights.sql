WITH labelled AS (
    SELECT row_number() OVER () AS rid, msg_id, v2, ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
    FROM messages WHERE v1 IS NOT NULL AND v2 IS NOT NULL),
train_terms AS (SELECT rid, unnest(list_filter(CASE WHEN v2 = '' THEN [''] WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, t))) AS token FROM labelled WHERE is_train),
distinct_terms AS (SELECT DISTINCT token FROM train_terms),
{{MURMUR3_TERM_BUCKET}},
m AS (SELECT count(*) AS m FROM labelled WHERE is_train),
doc_freq AS (
    SELECT b.bucket, count(DISTINCT t.rid) AS df
    FROM train_terms t JOIN term_bucket b ON b.token = t.token GROUP BY b.bucket),
idf AS (
    SELECT r.range::INTEGER AS bucket, coalesce(d.df, 0)::BIGINT AS doc_freq,
           ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
    FROM range(1000) r CROSS JOIN m LEFT JOIN doc_freq d ON d.bucket = r.range)
SELECT bucket, doc_freq, idf FROM idf
