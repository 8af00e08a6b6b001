WITH slots AS (
    SELECT (dayofweek(utc) + 1)::INT AS day_of_week, hour(utc)::INT AS hour, merchant_category,
           CASE hour(utc) // 6 WHEN 1 THEN 'morning' WHEN 2 THEN 'afternoon' ELSE 'evening/night' END AS time_of_day,
           count(*) AS transaction_count, sum(amount) AS total_volume, avg(amount) AS avg_amount
    FROM (SELECT *, make_timestamp(epoch_us(event_time)) AS utc FROM payments) GROUP BY ALL
)
SELECT * EXCLUDE (place), CASE WHEN place <= 10 THEN place::INT END AS peak_rank
FROM (SELECT *, row_number() OVER (ORDER BY transaction_count DESC, day_of_week, hour, merchant_category) AS place
      FROM slots)
