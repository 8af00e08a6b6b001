WITH events AS (
    SELECT amount, epoch_us(event_time) AS micros, max(micros) OVER () AS now FROM payments
), minutes AS (
    SELECT unnest(generate_series(greatest(min(micros) // 60000000, (max(now) - 540000001) // 60000000),
                                  max(now) // 60000000)) AS minute
    FROM events
)
SELECT to_timestamp(minute * 60) AS minute_start, count(micros) AS transaction_count,
       count(*) FILTER (micros >= now - 30000000) AS recent_count, min(amount) AS min_amount, max(amount) AS max_amount
FROM minutes LEFT JOIN events ON micros // 60000000 = minute GROUP BY minute
