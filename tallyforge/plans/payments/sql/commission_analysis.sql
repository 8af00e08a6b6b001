WITH types AS (
    SELECT merchant_category, commission_type, count(*) AS transaction_count,
           avg(commission_amount) AS avg_commission, sum(commission_amount) - 0.01 * sum(amount) AS net_profit
    FROM payments GROUP BY ALL
), categories AS (
    SELECT merchant_category, count(*) AS category_count, sum(commission_amount) AS total_commissions,
           avg(commission_amount) AS category_avg_commission,
           sum(commission_amount) / nullif(sum(amount), 0) AS commission_ratio
    FROM payments GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY merchant_category ORDER BY net_profit DESC, commission_type DESC) = 1
          AS is_optimal
FROM types JOIN categories USING (merchant_category)
