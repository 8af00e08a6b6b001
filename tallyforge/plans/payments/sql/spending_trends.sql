WITH weeks AS (
    SELECT to_timestamp(epoch_us(event_time) // 604800000000 * 604800) AS week_start, merchant_category,
           count(*) AS weekly_transactions, sum(amount) AS weekly_volume
    FROM payments GROUP BY ALL
)
SELECT *, weekly_volume - previous_week_volume AS volume_change,
       coalesce(weekly_volume > previous_week_volume, false) AS is_increasing
FROM (SELECT *, lag(weekly_volume) OVER (PARTITION BY merchant_category ORDER BY week_start) AS previous_week_volume
      FROM weeks)
