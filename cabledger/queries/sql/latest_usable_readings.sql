-- Each vehicle's newest reading with a known status.
SELECT vehicle_id, driver_id, zone, status, lat, lon, event_time AS last_event_ts
FROM $zoned_readings
WHERE usable
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, event_seq DESC) = 1
