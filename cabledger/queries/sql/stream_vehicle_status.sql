WITH latest AS (
    SELECT DISTINCT ON (vehicle_id)
           vehicle_id, driver_id, zone, status, lat, lon, idle_since, event_time AS last_event_ts
    FROM $applied_readings
    ORDER BY arrived_at DESC, event_seq DESC
)
SELECT * FROM latest
UNION ALL
SELECT * EXCLUDE (updated_at) FROM stored_status ANTI JOIN latest USING (vehicle_id)
