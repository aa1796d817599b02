SELECT vehicle_id,
       event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time, event_seq) AS resumed_at,
       trip_id, zone
FROM $zoned_readings
WHERE vehicle_id IS NOT NULL
QUALIFY status IN ('enroute', 'on_trip')
    AND coalesce(resumed_at, (SELECT max(event_time) FROM telemetry_readings))
        > event_time + INTERVAL 15 MINUTE
