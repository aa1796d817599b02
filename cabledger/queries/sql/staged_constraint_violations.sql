WITH checked AS (
    SELECT 'alerts' AS table_name, alert_id::VARCHAR AS row_key, [
        if(alert_type IS NULL, 'alert_type_null', NULL),
        if(severity IS NULL, 'severity_null', NULL),
        if(message IS NULL, 'message_null', NULL),
        if(created_at IS NULL, 'created_at_null', NULL),
        if(resolved IS NULL, 'resolved_null', NULL),
        if(length(alert_type) > 30, 'alert_type_too_long', NULL),
        if(length(vehicle_id) > 10, 'vehicle_id_too_long', NULL),
        if(length(zone) > 20, 'zone_too_long', NULL),
        if(alert_id IS DISTINCT FROM TRY_CAST(alert_id AS INT), 'alert_id_out_of_range', NULL),
        if(severity NOT IN ('INFO', 'WARNING', 'CRITICAL'), 'severity_unknown', NULL)
    ] AS rules
    FROM staged_alerts
    UNION ALL
    SELECT 'zone_metrics', concat_ws(' / ', timezone('UTC', window_start), zone), [
        if(window_end IS NULL, 'window_end_null', NULL),
        if(zone IS NULL, 'zone_null', NULL),
        if(idle_ratio IS NULL, 'idle_ratio_null', NULL),
        if(earnings IS NULL, 'earnings_null', NULL),
        if(updated_at IS NULL, 'updated_at_null', NULL),
        if(length(zone) > 20, 'zone_too_long', NULL),
        if(abs(idle_ratio) >= 10, 'idle_ratio_out_of_range', NULL),
        if(abs(earnings) >= 1e10, 'earnings_out_of_range', NULL)
    ] || [
        CASE WHEN n.value IS NULL THEN n.key || '_null'
             WHEN TRY_CAST(n.value AS INT) IS NULL THEN n.key || '_out_of_range' END
        FOR n IN map_entries(MAP {
            'active_vehicles': active_vehicles, 'on_trip_events': on_trip_events,
            'idle_events': idle_events, 'enroute_events': enroute_events,
            'trips_completed': trips_completed
        })
    ]
    FROM staged_zone_metrics
    UNION ALL
    SELECT 'heartbeats', component, [
        if(last_seen IS NULL, 'last_seen_null', NULL),
        if(status IS NULL, 'status_null', NULL),
        if(length(component) > 40, 'component_too_long', NULL),
        if(length(status) > 10, 'status_too_long', NULL),
        if(records_last IS DISTINCT FROM TRY_CAST(records_last AS INT),
           'records_last_out_of_range', NULL)
    ]
    FROM staged_heartbeats
)
SELECT * FROM (SELECT table_name, row_key, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
UNION
SELECT table_name, row_key, 'duplicate_key' FROM checked GROUP BY ALL HAVING count(*) > 1
