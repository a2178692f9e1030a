SELECT msg_id,
       CASE WHEN v1 IS NULL AND v2 IS NULL THEN 'null_label_and_body'
            WHEN v1 IS NULL THEN 'null_label' ELSE 'null_body' END AS reason
FROM messages WHERE v1 IS NULL OR v2 IS NULL
