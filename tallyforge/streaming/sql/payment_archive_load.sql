SELECT doc ->> 'transaction_id' AS transaction_id, event_time, doc ->> 'customer_id' AS customer_id,
       doc ->> 'merchant_id' AS merchant_id, doc ->> 'merchant_category' AS merchant_category,
       doc ->> 'payment_method' AS payment_method, amount,
       try_cast(doc ->> '$.location.lat' AS DOUBLE) AS lat, try_cast(doc ->> '$.location.lng' AS DOUBLE) AS lng,
       doc ->> '$.device_info.os' AS os, doc ->> '$.device_info.app_version' AS app_version,
       doc ->> '$.device_info.device_model' AS device_model, doc ->> 'status' AS status,
       doc ->> 'commission_type' AS commission_type, commission_amount, vat_amount, total_amount,
       doc ->> 'customer_type' AS customer_type, risk_level::INT AS risk_level,
       doc ->> 'failure_reason' AS failure_reason,
       strftime(make_timestamp(epoch_us(event_time)), '%Y%m%d') AS partition_date
FROM {{routed_messages}} WHERE route = 'valid'
