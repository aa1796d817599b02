SELECT a.* REPLACE (
           resolved OR (alert_type = 'LONG_IDLE' AND coalesce(status != 'idle', false)) AS resolved)
FROM stored_alerts a LEFT JOIN stored_status USING (vehicle_id)
