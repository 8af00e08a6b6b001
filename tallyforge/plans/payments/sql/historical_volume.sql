WITH series(time_range, days, metric, step) AS (
    VALUES ('24h', 1, 'total_amount', 3600), ('24h', 1, 'transaction_count', 3600),
           ('7d', 7, 'total_amount', 3600), ('7d', 7, 'transaction_count', 86400),
           ('30d', 30, 'total_amount', 3600), ('30d', 30, 'transaction_count', 86400)
), buckets AS (
    SELECT time_range, metric, step, epoch_us(event_time) // 1000000 // step * step AS bucket,
           sum(CASE metric WHEN 'total_amount' THEN amount ELSE 1 END) AS value
    FROM payments JOIN series
      ON epoch_us(event_time) >= (SELECT epoch_us(max(event_time)) FROM payments) - days * 86400000000
    GROUP BY ALL
), spine AS (
    SELECT time_range, metric, unnest(generate_series(min(bucket), max(bucket), step)) AS bucket
    FROM buckets GROUP BY time_range, metric, step
)
SELECT time_range, metric, to_timestamp(bucket) AS bucket_start, coalesce(value, 0) AS value
FROM spine LEFT JOIN buckets USING (time_range, metric, bucket)
