WITH vehicles AS (
    SELECT vehicle_id, NULL::TIMESTAMPTZ AS sim_time, coalesce(n, 0) AS alerts, status,
           last_event_ts, status = 'idle' AND last_event_ts >= idle_since + INTERVAL 1 HOUR AS due
    FROM stored_status
    FULL JOIN (
        SELECT vehicle_id, count(*) AS n FROM stored_alerts
        WHERE alert_type = 'LONG_IDLE' AND NOT resolved GROUP BY ALL
    ) USING (vehicle_id)
), days AS (
    SELECT vehicle_id, sim_time, coalesce(n, 0) AS alerts, coalesce(is_unprofitable, false) AS due
    FROM (SELECT *, timezone('UTC', report_date::TIMESTAMP) AS sim_time FROM stored_profit)
    FULL JOIN (
        SELECT vehicle_id, sim_time, count(*) AS n FROM stored_alerts
        WHERE alert_type = 'UNPROFITABLE' GROUP BY ALL
    ) USING (vehicle_id, sim_time)
), findings AS (
    SELECT vehicle_id, sim_time, alerts, unnest([
        if(alerts = 0 AND due, 'idle_alert_missing', NULL),
        if(alerts > 1, 'idle_alert_repeated', NULL),
        if(alerts > 0 AND status != 'idle', 'idle_alert_not_resolved', NULL),
        if(last_event_ts IS NULL, 'idle_alert_unknown_vehicle', NULL)
    ]) AS rule
    FROM vehicles
    UNION ALL
    SELECT vehicle_id, sim_time, alerts, unnest([
        if(alerts = 0 AND due, 'loss_alert_missing', NULL),
        if(alerts > 1, 'loss_alert_repeated', NULL),
        if(alerts > 0 AND NOT due, 'loss_alert_without_loss', NULL)
    ])
    FROM days
)
SELECT * FROM findings WHERE rule IS NOT NULL
