WITH documents AS (
    SELECT msg_offset, received_at,
           CASE WHEN json_valid(payload) AND ltrim(payload, E' \t\r\n') LIKE '{%' THEN payload ELSE '{}' END::JSON
               AS doc
    FROM payment_messages
), typed AS (
    SELECT *, try_cast(doc ->> 'amount' AS DOUBLE) AS amount, try_cast(doc ->> 'vat_amount' AS DOUBLE) AS vat_amount,
           try_cast(doc ->> 'commission_amount' AS DOUBLE) AS commission_amount,
           try_cast(doc ->> 'total_amount' AS DOUBLE) AS total_amount,
           try_cast(doc ->> 'risk_level' AS DOUBLE) AS risk_level,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?')
                THEN try_cast(rtrim(doc ->> 'timestamp', 'Z') || 'Z' AS TIMESTAMPTZ) END AS event_time,
           ['transaction_id', 'customer_id', 'merchant_id', 'merchant_category', 'payment_method', 'status',
            'commission_type', 'customer_type'] AS texts
    FROM documents
), checked AS (
    SELECT *,
           list_has_all(texts || ['timestamp', 'amount', 'vat_amount', 'commission_amount', 'total_amount',
                                  'risk_level', 'location', 'device_info', 'failure_reason'], json_keys(doc))
           AND len([name FOR name IN texts IF json_type(doc, name) = 'VARCHAR']) = len(texts)
           AND isfinite(amount + vat_amount + commission_amount + total_amount) AND risk_level = floor(risk_level)
           AND event_time IS NOT NULL AND json_type(doc, 'location') = 'OBJECT'
           AND len([v FOR v IN json_extract_string(doc, '$.location.*') IF try_cast(v AS DOUBLE) IS NULL]) = 0
           AND coalesce(json_type(doc, 'device_info'), 'NULL') IN ('NULL', 'OBJECT')
           AND list_has_all(['VARCHAR'], json_type(doc, '$.device_info.*'))
           AND coalesce(json_type(doc, 'failure_reason'), 'NULL') IN ('NULL', 'VARCHAR') AS well_formed,
           concat_ws(',',
               CASE WHEN amount + vat_amount + commission_amount <> total_amount THEN 'ERR_AMOUNT' END,
               CASE WHEN event_time NOT BETWEEN received_at - INTERVAL 24 HOUR AND received_at THEN 'ERR_TIME' END,
               CASE WHEN (doc ->> 'payment_method') = 'mobile' AND len(json_keys(doc, 'device_info')) > 0
                     AND coalesce(doc ->> '$.device_info.os', '') NOT IN ('iOS', 'Android') THEN 'ERR_DEVICE' END
           ) AS errors
    FROM typed
)
SELECT *, CASE WHEN well_formed IS NOT TRUE THEN 'malformed' WHEN errors = '' THEN 'valid' ELSE 'error' END AS route
FROM checked
