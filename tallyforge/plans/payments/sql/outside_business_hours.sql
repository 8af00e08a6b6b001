WITH zones(south, north, west, east, zone) AS (
    VALUES (26, 40, 44, 64, 'Asia/Tehran'), (22, 26, 51, 57, 'Asia/Dubai'),
           (47, 55, 6, 15, 'Europe/Berlin'), (42, 47, -83, -74, 'America/Toronto')
)
SELECT transaction_id, merchant_id, event_time, amount, zone, hour(timezone(zone, event_time))::INT AS local_hour
FROM payments JOIN zones
  ON location.lat >= south AND location.lat < north AND location.lng >= west AND location.lng < east
WHERE local_hour < 9 OR local_hour >= 17
