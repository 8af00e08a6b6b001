SELECT row_number() OVER (ORDER BY count(*) DESC, merchant_id)::INT AS rank, merchant_id,
       first(merchant_category ORDER BY event_time, transaction_id) AS merchant_category,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM payments GROUP BY merchant_id QUALIFY rank <= 5
