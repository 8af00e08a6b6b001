WITH totals AS (
    SELECT epoch_us(event_time) // 300000000 * 300 AS start, merchant_id,
           sum(commission_amount) AS total_commission, count(*) AS transaction_count
    FROM payments GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY total_commission DESC, merchant_id)::INT AS rank,
           row_number() OVER (ORDER BY total_commission DESC, start, merchant_id) AS overall
    FROM totals
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end, rank, merchant_id,
       total_commission, transaction_count, CASE WHEN overall <= 10 THEN overall::INT END AS overall_rank
FROM ranked WHERE rank <= 10
