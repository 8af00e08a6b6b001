WITH dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS monday FROM payments
), profiles AS (
    SELECT weeks.monday, customer_id, avg(amount) AS avg_transaction_amount,
           stddev_samp(amount) AS stddev_transaction_amount, count(*) AS total_transactions
    FROM (SELECT DISTINCT monday FROM dated) weeks JOIN dated ON dated.monday < weeks.monday GROUP BY ALL
)
SELECT transaction_id, customer_id, event_time, amount, monday AS profile_as_of, avg_transaction_amount,
       stddev_transaction_amount, total_transactions
FROM dated JOIN profiles USING (monday, customer_id) WHERE amount > 10 * avg_transaction_amount
