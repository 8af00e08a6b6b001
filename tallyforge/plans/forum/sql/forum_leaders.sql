WITH entries AS (
    SELECT 'thread' AS board, qid, NULL AS username, coalesce(list_count(comments), 0) AS answer_count
    FROM forum_questions
    UNION ALL SELECT 'user', NULL, coalesce(cusername, 'Unknown'), count(*) FROM {{answers}} GROUP BY 3
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY answer_count DESC, qid, username)::INT AS rank, qid,
       username,
       answer_count
FROM entries QUALIFY rank <= 10
