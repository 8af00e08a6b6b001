WITH series AS {{counted_series}}, stations AS (
    SELECT station_id, list(total_users ORDER BY step) AS counts FROM series GROUP BY ALL
), histories AS (
    SELECT id, station_id, day_date,
           [CASE WHEN len(counts) > size THEN counts[greatest(step, size) - size + 1:greatest(step, size)] END
            FOR size IN [3, 7, 14]] AS earlier
    FROM series JOIN stations USING (station_id)
)
SELECT id, station_id, day_date, list_avg(earlier[1]) AS mean_3, list_stddev_samp(earlier[1]) AS std_3,
       list_avg(earlier[2]) AS mean_7, list_stddev_samp(earlier[2]) AS std_7,
       list_avg(earlier[3]) AS mean_14, list_stddev_samp(earlier[3]) AS std_14
FROM histories
