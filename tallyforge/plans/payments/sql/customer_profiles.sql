SELECT customer_id, count(*) AS total_transactions, avg(amount) AS avg_transaction_amount,
       stddev_samp(amount) AS stddev_transaction_amount, max(amount) AS max_transaction_amount,
       min(amount) AS min_transaction_amount, first(customer_type ORDER BY event_time, transaction_id) AS customer_type
FROM payments GROUP BY customer_id
