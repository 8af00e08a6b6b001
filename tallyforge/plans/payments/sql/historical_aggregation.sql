SELECT strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') AS event_date, merchant_id, merchant_category,
       count(*) AS transaction_count, sum(amount) AS daily_volume, avg(amount) AS avg_transaction_amount
FROM payments GROUP BY ALL
