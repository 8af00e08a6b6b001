SELECT 'VELOCITY_CHECK' AS fraud_type, customer_id, window_end AS alert_time,
       list_sort(transaction_ids) AS transaction_ids, fraud_description
FROM {{velocity_alert_stream}}
UNION ALL
SELECT 'GEO_IMPOSSIBILITY', customer_id, event_time, list_sort([previous_transaction_id, transaction_id]),
       fraud_description
FROM {{geo_alert_stream}}
UNION ALL
SELECT 'AMOUNT_ANOMALY', customer_id, event_time, [transaction_id], fraud_description
FROM {{amount_alert_stream}}
