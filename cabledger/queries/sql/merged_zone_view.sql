WITH readings AS (
    SELECT *, 'lake' AS side FROM $zoned_readings
    UNION ALL BY NAME
    SELECT *, 'live' AS side, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start
    FROM $stream_lake_ingest
)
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
       coalesce(sum(if(abs(fare) >= 1e12, 0, fare)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS earnings,
       if(min(side) = max(side), min(side), 'both') AS origin
FROM readings
GROUP BY window_start, zone
