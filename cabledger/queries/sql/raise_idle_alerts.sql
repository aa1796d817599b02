SELECT 'LONG_IDLE' AS alert_type, 'WARNING' AS severity, vehicle_id, zone,
       format('Idle for {} simulated minutes', idle_minutes) AS message,
       last_event_ts AS sim_time
FROM $vehicle_list
ANTI JOIN (FROM stored_alerts WHERE alert_type = 'LONG_IDLE' AND NOT resolved) USING (vehicle_id)
WHERE status = 'idle' AND last_event_ts >= idle_since + INTERVAL 60 MINUTE
