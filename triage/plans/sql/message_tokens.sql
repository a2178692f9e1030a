SELECT msg_id,
       CASE WHEN v2 = '' THEN ['']
            WHEN rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(lower(rtrim(v2, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
                                       '[ \t\n\x0B\f\r]') END AS tokens
FROM messages WHERE v2 IS NOT NULL
