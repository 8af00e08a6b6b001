SELECT user_id_trustor, item_id, avg(label) AS trusted_avg_rating, count(*) AS trusted_ratings
FROM trust_edges JOIN film_ratings ON user_id = user_id_trustee WHERE label IS NOT NULL GROUP BY ALL
