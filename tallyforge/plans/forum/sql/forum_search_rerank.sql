WITH scores AS (
    SELECT query_id, qid, rank AS keyword_rank,
           sum(tf) FILTER (asked) / sqrt(2 * sum(tf * tf)) AS rerank_score
    FROM {{forum_keyword_search}} JOIN {{postings}} USING (qid)
    LEFT JOIN (SELECT *, true AS asked FROM {{search_words}}) USING (query_id, word)
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(rerank_score, 9) DESC, keyword_rank)::INT
    AS rank,
       qid, keyword_rank, rerank_score
FROM scores
