SELECT vehicle_id, driver_id, zone, status, lat, lon, event_time AS last_event_ts
FROM $zoned_readings
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, event_seq DESC) = 1
