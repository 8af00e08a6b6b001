WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df, sum(tf) OVER () AS all_words,
           (SELECT count(*) FROM forum_questions) AS n
    FROM {{postings}}
), scores AS (
    SELECT query_id, qid,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / (all_words / n))))
               AS score
    FROM postings JOIN {{search_words}} USING (word) GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, qid)::INT AS rank, qid, score
FROM scores QUALIFY rank <= 5
