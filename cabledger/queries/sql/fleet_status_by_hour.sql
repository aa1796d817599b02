WITH hours AS (
    SELECT TIMESTAMPTZ '2026-03-01 01:00:00+00' + range * INTERVAL 1 HOUR AS as_of FROM range(336)
), states AS (
    SELECT status, event_time,
           lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time, event_seq) AS ends
    FROM $dated_readings
    WHERE usable
)
SELECT as_of,
       count(status) AS fleet_size,
       count(*) FILTER (status = 'on_trip') AS on_trip,
       count(*) FILTER (status = 'enroute') AS enroute,
       count(*) FILTER (status = 'idle') AS idle,
       (((on_trip + enroute) * 20000 // nullif(fleet_size, 0) + 1) // 2 * 0.0001)::DECIMAL(5, 4)
           AS utilization
FROM hours LEFT JOIN states ON event_time <= as_of AND as_of < coalesce(ends, 'infinity')
GROUP BY as_of
