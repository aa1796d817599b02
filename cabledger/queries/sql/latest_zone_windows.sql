SELECT zone, window_start, window_end, active_vehicles, trips_completed AS trips_per_hour,
       idle_ratio, earnings
FROM $zone_window_metrics
QUALIFY window_start = max(window_start) OVER (PARTITION BY zone)
    AND window_start >= max(window_start) OVER () - INTERVAL 2 HOUR
