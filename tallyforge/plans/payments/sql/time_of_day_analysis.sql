SELECT CASE epoch_us(event_time) // 21600000000 % 4 WHEN 1 THEN 'morning' WHEN 2 THEN 'afternoon'
       ELSE 'evening/night' END AS time_of_day,
       merchant_category, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM payments GROUP BY ALL
