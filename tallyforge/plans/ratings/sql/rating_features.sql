WITH averaged AS (
    SELECT *, avg(label) OVER (PARTITION BY user_id) AS user_avg, avg(label) OVER (PARTITION BY item_id) AS item_avg,
           nullif(count(label) OVER (PARTITION BY item_id), 0) AS item_rating_count
    FROM film_ratings
)
SELECT r.*, user_avg - item_avg AS rating_diff,
       (SELECT count(*) FROM trust_edges e WHERE e.user_id_trustor = r.user_id) AS trust_count,
       coalesce(t.trusted_avg_rating, if(label IS NULL, (SELECT avg(label) FROM film_ratings), user_avg))
           AS trusted_avg_rating
FROM averaged r LEFT JOIN {{trusted_item_average}} t ON t.user_id_trustor = r.user_id AND t.item_id = r.item_id
