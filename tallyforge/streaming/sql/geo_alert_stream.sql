WITH moves AS (
    SELECT transaction_id, lag(transaction_id) OVER timeline AS previous_transaction_id, customer_id, event_time,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline)) / 1e6 AS seconds_apart,
           2 * 6371 * asin(sqrt(
               sin(radians(location.lat - lag(location.lat) OVER timeline) / 2) ^ 2
               + cos(radians(location.lat)) * cos(radians(lag(location.lat) OVER timeline))
                 * sin(radians(location.lng - lag(location.lng) OVER timeline) / 2) ^ 2
           )) AS distance_km
    FROM payments WHERE location.lat IS NOT NULL AND location.lng IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_time, transaction_id)
)
SELECT *, format('Customer {} made transactions {:.2f} km apart within 5 minutes', customer_id, distance_km)
          AS fraud_description
FROM moves WHERE seconds_apart <= 300 AND distance_km > 50
