SELECT transaction_id, event_time, amount, strftime(make_timestamp(epoch_us(event_time)), '%Y%m%d') AS partition_date
FROM payments WHERE event_time >= (SELECT max(event_time) FROM payments) - INTERVAL 24 HOUR
