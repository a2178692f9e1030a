SELECT * FROM messages WHERE v2 IS NOT NULL AND regexp_matches(v2, '[^\x00-\x20]')
