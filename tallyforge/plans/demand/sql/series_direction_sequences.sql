WITH kept AS (
    SELECT id, station_id, day_date, total_users, [temperature, feels_like_temp, humidity, wind_speed, total_users] AS x
    FROM {{dated_days}}
    WHERE day_date IS NOT NULL AND temperature + feels_like_temp + humidity + wind_speed + total_users IS NOT NULL
    QUALIFY total_users < quantile_cont(total_users, 0.99) OVER (PARTITION BY station_id) - 1e-7
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day_date, id) AS step,
           count(*) OVER (PARTITION BY station_id) AS days, (3 * (days - 30) + 9) // 10 AS held
    FROM kept
), ranges AS (
    SELECT station_id, [min(x[1]), min(x[2]), min(x[3]), min(x[4]), min(x[5])] AS low,
           [max(x[1]), max(x[2]), max(x[3]), max(x[4]), max(x[5])] AS high
    FROM placed WHERE step <= days - held GROUP BY ALL
), scaled AS (
    SELECT *, [coalesce((x[f] - low[f]) / nullif(high[f] - low[f], 0), 0) FOR f IN range(1, 6)] AS features
    FROM placed JOIN ranges USING (station_id)
)
SELECT id, station_id,
       CASE WHEN step > days - (held + 1) // 2 THEN 'test' WHEN step > days - held THEN 'validation' ELSE 'train' END
           AS split,
       (lead(total_users, 3) OVER series > total_users)::INT AS label,
       list(features) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS lookback
FROM scaled WINDOW series AS (PARTITION BY station_id ORDER BY step) QUALIFY step > 30
