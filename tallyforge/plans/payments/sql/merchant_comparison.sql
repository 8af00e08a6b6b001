SELECT merchant_category, count(*) AS total_transactions, sum(amount) AS total_volume,
       avg(amount) AS avg_transaction_size, avg((status = 'approved')::INT) AS approval_rate
FROM payments GROUP BY ALL
