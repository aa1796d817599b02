SELECT count(*) AS fleet_size,
       count(*) FILTER (status = 'on_trip') AS on_trip,
       count(*) FILTER (status = 'enroute') AS enroute,
       count(*) FILTER (status = 'idle') AS idle,
       on_trip + enroute AS active_vehicles,
       ((idle * 20000 // nullif(fleet_size, 0) + 1) // 2 * 0.0001)::DECIMAL(5, 4) AS idle_ratio,
       ((active_vehicles * 20000 // nullif(fleet_size, 0) + 1) // 2 * 0.0001)::DECIMAL(5, 4)
           AS utilization,
       max(last_event_ts) AS sim_time
FROM stored_status
