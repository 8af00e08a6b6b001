SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day_date, id) - 1 AS step
FROM {{dated_days}} WHERE day_date IS NOT NULL AND total_users IS NOT NULL
