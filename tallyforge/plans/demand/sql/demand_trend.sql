SELECT station_id, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_slope(total_users, step) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(total_users, step) END AS intercept,
       max(total_users) AS max_users, first(day_date ORDER BY total_users DESC, day_date) AS max_date,
       min(total_users) AS min_users, first(day_date ORDER BY total_users, day_date) AS min_date
FROM {{counted_series}} GROUP BY station_id
