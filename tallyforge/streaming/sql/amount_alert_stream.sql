SELECT transaction_id, customer_id, event_time, amount, avg(amount) OVER customer AS avg_transaction_amount,
       stddev_samp(amount) OVER customer AS stddev_transaction_amount, count(*) OVER customer AS total_transactions,
       format('Customer {} made transaction of {:.2f} which is >1000% of their average ({:.2f})',
              customer_id, amount, round(avg_transaction_amount::DECIMAL(38, 7), 2)::DOUBLE) AS fraud_description
FROM payments WINDOW customer AS (PARTITION BY customer_id) QUALIFY amount > 10 * avg_transaction_amount
