SELECT event_date,
       count(*) AS readings,
       count(*) - count(DISTINCT event_seq) AS retried_rows,
       count(*) FILTER (vehicle_id IS NULL) AS no_vehicle,
       count(*) FILTER (coalesce(status, '') NOT IN ('idle', 'enroute', 'on_trip')) AS bad_status,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND zone = 'Unknown') AS outside_zones,
       count(*) FILTER (fare IS NOT NULL AND trip_id IS NULL) AS fare_without_trip,
       count(*) FILTER (arrived_at > event_time + INTERVAL 10 MINUTE) AS late,
       count(*) FILTER (arrived_at < event_time) AS early
FROM $zoned_readings
GROUP BY ALL
