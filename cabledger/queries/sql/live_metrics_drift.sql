WITH exact AS (SELECT * FROM $zone_window_metrics)
SELECT window_start, zone,
       coalesce(s.on_trip_events + s.idle_events + s.enroute_events, 0)
           - coalesce(e.on_trip_events + e.idle_events + e.enroute_events, 0) AS readings_error,
       coalesce(s.active_vehicles, 0) - coalesce(e.active_vehicles, 0) AS vehicles_error,
       coalesce(s.trips_completed, 0) - coalesce(e.trips_completed, 0) AS trips_error,
       (coalesce(s.earnings, 0) - coalesce(e.earnings, 0))::DECIMAL(18, 2) AS earnings_error
FROM stored_zone_metrics s FULL JOIN exact e USING (window_start, zone)
WHERE readings_error != 0 OR vehicles_error != 0 OR trips_error != 0 OR earnings_error != 0
