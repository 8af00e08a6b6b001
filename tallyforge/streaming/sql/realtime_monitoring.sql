SELECT to_timestamp(slot * 20) AS window_start, to_timestamp(slot * 20 + 60) AS window_end, merchant_category,
       count(*) AS transaction_count, avg(amount) AS avg_amount, sum(amount) AS total_amount,
       sum(commission_amount) AS total_commission, sum(commission_amount) / nullif(sum(amount), 0) AS commission_ratio
FROM (SELECT *, epoch_us(event_time) // 20000000 - unnest(range(3)) AS slot FROM payments) GROUP BY ALL
