SELECT msg_offset, CASE WHEN well_formed THEN doc ->> 'transaction_id' END AS transaction_id, route,
       CASE WHEN well_formed THEN errors END AS errors
FROM {{routed_messages}}
