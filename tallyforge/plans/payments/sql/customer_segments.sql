SELECT customer_id, count(*) AS transaction_frequency, sum(amount) AS total_spent, avg(amount) AS avg_transaction_size,
       ((SELECT epoch_us(max(event_time)) // 86400000000 FROM payments) - epoch_us(max(event_time)) // 86400000000)::INT
           AS days_since_last_purchase,
       CASE WHEN count(*) > 50 THEN 'High Frequency'
            WHEN sum(amount) > 5000000 THEN 'High Value'
            WHEN epoch_us(max(max(event_time)) OVER ()) // 86400000000 - epoch_us(max(event_time)) // 86400000000 < 7
                THEN 'Active'
            ELSE 'Standard' END AS segment
FROM payments GROUP BY customer_id
