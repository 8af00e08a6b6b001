SELECT merchant_category, (quarter * 6)::INT AS start_hour,
       ['Late Night (12AM-6AM)', 'Morning (6AM-12PM)', 'Afternoon (12PM-6PM)', 'Evening (6PM-12AM)'][quarter + 1]
           AS time_segment,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (SELECT merchant_category, amount, epoch_us(event_time) // 21600000000 % 4 AS quarter FROM payments)
GROUP BY ALL
