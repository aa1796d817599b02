-- The readings in the waiting messages, with the columns of the readings table.
SELECT message_id AS event_seq, parsed.* EXCLUDE (message_id), arrived_at
FROM $parse_telemetry parsed JOIN telemetry_messages USING (message_id)
