SELECT ['day_zone', 'day', 'zone', 'total'][grouping(event_date, zone) + 1] AS level,
       event_date, zone,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT trip_id) FILTER (fare IS NOT NULL) AS trips,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings
FROM $zoned_readings
GROUP BY CUBE (event_date, zone)
