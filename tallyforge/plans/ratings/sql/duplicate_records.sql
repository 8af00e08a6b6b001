SELECT 'film_ratings' AS source, id, min(id) OVER same AS first_id, row_number() OVER same AS occurrence
FROM film_ratings WINDOW same AS (PARTITION BY user_id, item_id, label ORDER BY id) QUALIFY occurrence > 1
UNION ALL
SELECT 'trust_edges', id, min(id) OVER alike, row_number() OVER alike AS occurrence
FROM trust_edges WINDOW alike AS (PARTITION BY user_id_trustor, user_id_trustee, trust_value ORDER BY id)
QUALIFY occurrence > 1
