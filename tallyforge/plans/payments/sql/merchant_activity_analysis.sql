WITH hours AS (
    SELECT merchant_id, merchant_category, to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour,
           count(*) AS n
    FROM payments GROUP BY ALL
), spikes AS (
    SELECT * FROM hours
    WINDOW history AS (PARTITION BY merchant_id ORDER BY hour, merchant_category
                       ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY avg(n) OVER history > 5 AND n > avg(n) OVER history + 3 * stddev_samp(n) OVER history + 1e-9
)
SELECT merchant_id, merchant_category, count(*) AS spike_count, max(n) AS peak_volume, avg(n) AS avg_normal_volume,
       max(hour) AS last_spike_time
FROM spikes GROUP BY ALL
