WITH days AS (
    SELECT id, day_date, (isodow(day_date) - 1)::INT AS day_of_week, dayofyear(day_date)::INT AS day_of_year,
           coalesce(temperature, median(temperature) FILTER (total_users IS NOT NULL) OVER ()) AS t,
           coalesce(feels_like_temp, median(feels_like_temp) FILTER (total_users IS NOT NULL) OVER ()) AS f,
           coalesce(humidity, median(humidity) FILTER (total_users IS NOT NULL) OVER ()) AS h,
           coalesce(wind_speed, median(wind_speed) FILTER (total_users IS NOT NULL) OVER ()) AS w,
           2 * pi() * month(day_date) / 12 AS monthly, 2 * pi() * day_of_week / 7 AS weekly,
           2 * pi() * day_of_year / 365.25 AS yearly
    FROM {{dated_days}}
)
SELECT id, day_date, day_of_week, day_of_year, week(day_date)::INT AS week_of_year, quarter(day_date)::INT AS quarter,
       day_of_week >= 5 AS is_weekend, round(sin(monthly), 14) AS month_sin, round(cos(monthly), 14) AS month_cos,
       sin(weekly) AS day_sin, cos(weekly) AS day_cos, sin(yearly) AS fourier_sin_1, cos(yearly) AS fourier_cos_1,
       sin(2 * yearly) AS fourier_sin_2, cos(2 * yearly) AS fourier_cos_2, t AS temperature, f AS feels_like_temp,
       h AS humidity, w AS wind_speed, t * t AS temp_squared, h * h AS humidity_squared, t * h AS temp_humidity
FROM days
