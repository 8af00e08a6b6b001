SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       count(*) FILTER (route = 'valid') AS valid_count, count(*) FILTER (route = 'error') AS error_count,
       count(*) FILTER (route = 'malformed') AS malformed_count,
       coalesce(sum(amount) FILTER (route = 'valid'), 0) AS volume,
       coalesce(sum(commission_amount) FILTER (route = 'valid'), 0) AS commission,
       count(DISTINCT customer) FILTER (route = 'valid') AS customers,
       count(*) FILTER (route = 'valid' AND amount > 10 * usual) AS amount_alerts
FROM (SELECT *, doc ->> 'customer_id' AS customer, avg(amount) OVER (PARTITION BY route, customer) AS usual
      FROM {{routed_messages}})
GROUP BY ALL
