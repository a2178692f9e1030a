WITH rows_ AS (SELECT row_number() OVER () AS rid, msg_id, v1, v2 FROM messages WHERE v2 IS NOT NULL),
row_terms AS (SELECT rid, msg_id, unnest(list_filter(CASE WHEN v2 = '' THEN [''] WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \t\n\x0B\f\r]') END, lambda t: NOT list_contains({{STOP_WORDS}}, t))) AS token FROM rows_),
distinct_terms AS (SELECT DISTINCT token FROM row_terms),
{{MURMUR3_TERM_BUCKET}}
SELECT b.bucket, count(DISTINCT r.token)::BIGINT AS distinct_terms, count(*)::BIGINT AS occurrences
FROM row_terms r JOIN term_bucket b ON b.token = r.token
GROUP BY b.bucket
