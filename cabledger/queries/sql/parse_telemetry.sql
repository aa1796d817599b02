SELECT message_id,
       body ->> 'trip_id' AS trip_id,
       body ->> 'driver_id' AS driver_id,
       body ->> 'vehicle_id' AS vehicle_id,
       TRY_CAST((body -> 'lat')::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST((body -> 'lon')::VARCHAR AS DOUBLE) AS lon,
       TRY_CAST((body -> 'speed')::VARCHAR AS DOUBLE) AS speed,
       body ->> 'status' AS status,
       TRY_CAST((body -> 'fare')::VARCHAR AS DOUBLE) AS fare,
       event_time
FROM $decoded_messages
WHERE event_time IS NOT NULL
