WITH telemetry_readings AS $message_readings,
alerts AS (
    SELECT vehicle_id, count(*) AS logged, count(*) FILTER (NOT resolved) AS still_open
    FROM $stream_idle_alerts
    GROUP BY ALL
), lake AS (
    SELECT vehicle_id, count(*) AS landed FROM telemetry_readings GROUP BY ALL
)
SELECT vehicle_id, driver_id, zone, status, idle_since, last_event_ts,
       coalesce(logged, 0) AS idle_alerts,
       coalesce(still_open, 0) AS open_idle_alerts,
       coalesce(landed, 0) AS lake_readings
FROM $stream_vehicle_status LEFT JOIN alerts USING (vehicle_id) LEFT JOIN lake USING (vehicle_id)
