WITH texts AS (
    SELECT 'question' AS kind, coalesce(qbody, '') AS body FROM forum_questions
    UNION ALL SELECT 'answer', coalesce(cbody, '') FROM {{answers}}
), measured AS (
    SELECT kind || '_chars' AS measure, length(body) AS value FROM texts
    UNION ALL SELECT kind || '_words', len(regexp_extract_all(body, '[^\s\v\x{85}\pZ]+')) FROM texts
    UNION ALL SELECT 'answers_per_question', coalesce(list_count(comments), 0) FROM forum_questions
)
SELECT measure, count(*) AS n, count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value > 0) AS nonzero_count,
       avg(value) AS mean, median(value) AS median
FROM measured GROUP BY measure
