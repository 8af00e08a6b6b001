SELECT to_timestamp(slot * 20) AS window_start, to_timestamp(slot * 20 + 60) AS window_end, commission_type,
       sum(commission_amount) AS total_commission_by_type, count(*) AS transaction_count
FROM (SELECT *, epoch_us(event_time) // 20000000 - unnest(range(3)) AS slot FROM payments) GROUP BY ALL
