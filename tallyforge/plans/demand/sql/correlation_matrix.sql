WITH cells AS (
    SELECT id, unnest(['year', 'month', 'temperature', 'feels_like_temp', 'humidity', 'wind_speed', 'total_users'])
        AS name,
           unnest([year, month, temperature, feels_like_temp, humidity, wind_speed, total_users]) AS value
    FROM daily_demand
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (id) GROUP BY ALL
