WITH customers AS (
    SELECT customer_id,
           coalesce(nullif(trim(first(customer_type ORDER BY event_time, transaction_id), ' '), ''), 'individual')
               AS customer_type,
           count(*) AS transaction_count,
           count(*) / count(DISTINCT epoch_us(event_time) // 86400000000) AS avg_daily_transactions
    FROM payments GROUP BY customer_id
)
SELECT 'count' AS ranking, row_number() OVER (ORDER BY transaction_count DESC, customer_id)::INT AS rank, *
FROM customers QUALIFY rank <= 20
UNION ALL
SELECT 'daily', row_number() OVER (ORDER BY avg_daily_transactions DESC, customer_id)::INT AS rank, *
FROM customers QUALIFY rank <= 20
