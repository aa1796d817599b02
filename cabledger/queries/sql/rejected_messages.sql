SELECT message_id, message_key, payload, arrived_at,
       CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN stamp IS NULL THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM $decoded_messages
WHERE event_time IS NULL
