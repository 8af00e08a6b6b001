SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, kind AS customer_type,
       count(*) FILTER (trim(given, ' ') = kind) AS transaction_count
FROM (SELECT event_time, customer_type AS given, unnest(['individual', 'business', 'CIP']) AS kind FROM payments)
GROUP BY ALL
