WITH steps AS $applied_readings,
logged AS (
    SELECT * FROM stored_alerts WHERE alert_type = 'LONG_IDLE'
), raised AS (
    SELECT DISTINCT ON (vehicle_id, spell) * FROM steps
    ANTI JOIN (SELECT vehicle_id, 0 AS spell FROM logged WHERE NOT resolved) USING (vehicle_id, spell)
    WHERE event_time >= idle_since + INTERVAL 60 MINUTE
    ORDER BY arrived_at, event_seq
)
SELECT alert_id AS stored_alert_id, alert_type, severity, vehicle_id, zone, message, sim_time,
       resolved OR EXISTS (FROM steps WHERE steps.vehicle_id = logged.vehicle_id AND spell > 0)
           AS resolved
FROM logged
UNION ALL
SELECT NULL, 'LONG_IDLE', 'WARNING', vehicle_id, zone,
       format('Idle for {} simulated minutes',
              round((epoch_us(event_time) - epoch_us(idle_since)) / 6e7)::BIGINT),
       event_time, ended
FROM raised
