SELECT year(utc)::INT AS year, week(utc)::INT AS week_num, customer_type, year(utc) || '-' || week(utc) AS week,
       count(DISTINCT customer_id) AS unique_customers, sum(amount) AS weekly_volume
FROM (SELECT *, make_timestamp(epoch_us(event_time)) AS utc FROM payments) GROUP BY ALL
