SELECT strftime(make_timestamp(epoch_us(event_time)), '%Y-%m') AS month, merchant_category,
       sum(commission_amount) AS total_commission, avg(commission_amount) AS avg_commission,
       sum(commission_amount) / nullif(sum(amount), 0) AS commission_ratio
FROM payments GROUP BY ALL
