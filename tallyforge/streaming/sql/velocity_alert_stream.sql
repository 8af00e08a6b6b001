SELECT to_timestamp(slot * 30) AS window_start, to_timestamp(slot * 30 + 120) AS window_end, customer_id,
       count(*) AS transaction_count, list(transaction_id ORDER BY event_time, transaction_id) AS transaction_ids,
       format('Customer {} made {} transactions in 2 minutes (threshold: 5)', customer_id, count(*))
           AS fraud_description
FROM (SELECT *, epoch_us(event_time) // 30000000 - unnest(range(4)) AS slot FROM payments)
GROUP BY slot, customer_id HAVING count(*) > 5
