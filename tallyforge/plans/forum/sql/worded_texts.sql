SELECT source, qid,
       regexp_extract_all(regexp_replace(translate(body, chr(1610) || chr(1603), chr(1740) || chr(1705)),
                                         '[\x{064B}-\x{0652}]', '', 'g'), '[\pL\pN]+') AS words
FROM (SELECT 'question' AS source, qid, coalesce(qbody, '') AS body FROM forum_questions
      UNION ALL SELECT 'answer', qid, coalesce(cbody, '') FROM {{answers}})
