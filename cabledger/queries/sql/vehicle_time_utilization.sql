WITH timed AS (
    SELECT *, least(600, coalesce(
               lead(floor(epoch(event_time))) OVER track - floor(epoch(event_time)), 0)) AS span
    FROM $dated_readings
    WHERE usable
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, event_seq)
)
SELECT event_date AS report_date, vehicle_id,
       sum(if(status = 'idle', span, 0))::BIGINT AS idle_seconds,
       sum(if(status = 'enroute', span, 0))::BIGINT AS enroute_seconds,
       sum(if(status = 'on_trip', span, 0))::BIGINT AS on_trip_seconds,
       (((enroute_seconds + on_trip_seconds) * 20000 // nullif(sum(span)::BIGINT, 0) + 1)
           // 2 * 0.0001)::DECIMAL(5, 4) AS utilization
FROM timed
GROUP BY event_date, vehicle_id
