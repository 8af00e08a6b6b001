WITH arrivals AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY received_at, msg_offset) - 1) // count(*) OVER ())::INT AS batch
    FROM {{routed_messages}} WHERE route = 'valid'
), changes AS (
    SELECT batch, slot, doc ->> 'merchant_category' AS merchant_category, count(*) AS events, sum(amount) AS amount,
           sum(commission_amount) AS commission
    FROM (SELECT *, epoch_us(event_time) // 20000000 - unnest(range(3)) AS slot FROM arrivals) GROUP BY ALL
)
SELECT batch, to_timestamp(slot * 20) AS window_start, to_timestamp(slot * 20 + 60) AS window_end, merchant_category,
       (sum(events) OVER so_far)::BIGINT AS transaction_count, sum(amount) OVER so_far / transaction_count AS avg_amount,
       sum(amount) OVER so_far AS total_amount, sum(commission) OVER so_far AS total_commission,
       total_commission / nullif(total_amount, 0) AS commission_ratio
FROM changes WINDOW so_far AS (PARTITION BY slot, merchant_category ORDER BY batch)
