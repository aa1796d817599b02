-- A snapshot has sound keys, nulls and domains, so only widths and limits can be broken.
WITH checked AS (
    SELECT 'status' AS table_name, vehicle_id AS row_key, unnest([
        if(length(vehicle_id) > 10, 'vehicle_id_too_long', NULL),
        if(length(driver_id) > 10, 'driver_id_too_long', NULL),
        if(length(zone) > 20, 'zone_too_long', NULL),
        if(abs(lat) >= 1000, 'lat_out_of_range', NULL),
        if(abs(lon) >= 1000, 'lon_out_of_range', NULL)
    ]) AS rule
    FROM stored_status
    UNION ALL
    SELECT 'alerts', alert_id::VARCHAR, unnest([
        if(length(alert_type) > 30, 'alert_type_too_long', NULL),
        if(length(vehicle_id) > 10, 'vehicle_id_too_long', NULL),
        if(length(zone) > 20, 'zone_too_long', NULL),
        if(alert_id NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1, 'alert_id_out_of_range', NULL)
    ])
    FROM stored_alerts
    UNION ALL
    SELECT 'profit', report_date || ' / ' || vehicle_id, unnest([
        if(length(vehicle_id) > 10, 'vehicle_id_too_long', NULL),
        if(abs(earnings) >= 1e10, 'earnings_out_of_range', NULL),
        if(trips NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1, 'trips_out_of_range', NULL),
        if(abs(distance_covered) >= 1e8, 'distance_covered_out_of_range', NULL),
        if(abs(fuel_cost) >= 1e10, 'fuel_cost_out_of_range', NULL),
        if(abs(maintenance_cost) >= 1e10, 'maintenance_cost_out_of_range', NULL),
        if(abs(total_cost) >= 1e10, 'total_cost_out_of_range', NULL),
        if(abs(profit) >= 1e10, 'profit_out_of_range', NULL),
        if(abs(profit_margin) >= 100, 'profit_margin_out_of_range', NULL)
    ])
    FROM stored_profit
    UNION ALL
    SELECT 'zone_metrics', timezone('UTC', window_start) || ' / ' || zone, unnest([
        if(length(zone) > 20, 'zone_too_long', NULL),
        if(active_vehicles NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1,
           'active_vehicles_out_of_range', NULL),
        if(on_trip_events NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1,
           'on_trip_events_out_of_range', NULL),
        if(idle_events NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1,
           'idle_events_out_of_range', NULL),
        if(enroute_events NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1,
           'enroute_events_out_of_range', NULL),
        if(trips_completed NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1,
           'trips_completed_out_of_range', NULL),
        if(abs(earnings) >= 1e10, 'earnings_out_of_range', NULL)
    ])
    FROM stored_zone_metrics
    UNION ALL
    SELECT 'heartbeats', component, unnest([
        if(length(component) > 40, 'component_too_long', NULL),
        if(length(status) > 10, 'status_too_long', NULL),
        if(records_last NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1, 'records_last_out_of_range', NULL)
    ])
    FROM $upsert_heartbeats
)
SELECT * FROM checked WHERE rule IS NOT NULL
