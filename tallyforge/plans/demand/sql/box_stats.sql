WITH cells AS (
    SELECT month, unnest(['total_users', 'temperature', 'feels_like_temp', 'humidity', 'wind_speed']) AS measure,
           unnest([total_users, temperature, feels_like_temp, humidity, wind_speed]) AS value
    FROM daily_demand WHERE month IS NOT NULL
), boxes AS (
    SELECT measure, month, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT measure, month, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM cells JOIN boxes USING (measure, month))
GROUP BY ALL
