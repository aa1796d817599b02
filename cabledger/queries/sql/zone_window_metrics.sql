SELECT window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       zone,
       count(DISTINCT vehicle_id) AS active_vehicles,
       count(*) FILTER (status = 'on_trip') AS on_trip_events,
       count(*) FILTER (status = 'idle') AS idle_events,
       count(*) FILTER (status = 'enroute') AS enroute_events,
       ((idle_events * 20000 // greatest(on_trip_events + idle_events + enroute_events, 1) + 1)
           // 2 * 0.0001)::DECIMAL(5, 4) AS idle_ratio,
       count(DISTINCT trip_id) FILTER (fare IS NOT NULL) AS trips_completed,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings
FROM $zoned_readings
GROUP BY window_start, zone
