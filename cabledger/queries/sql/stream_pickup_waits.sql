SELECT vehicle_id, trip_id,
       min(event_time) FILTER (status = 'enroute') AS dispatched_at,
       min(event_time) FILTER (status = 'on_trip') AS pickup_at,
       first(zone ORDER BY event_time, event_seq) FILTER (status = 'on_trip') AS pickup_zone,
       (floor(epoch(pickup_at)) - floor(epoch(dispatched_at)))::BIGINT AS wait_seconds
FROM $zoned_readings
WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL
GROUP BY vehicle_id, trip_id
HAVING dispatched_at IS NOT NULL
