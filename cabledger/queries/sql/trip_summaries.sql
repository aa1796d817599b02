WITH readings AS (
    SELECT * FROM $zoned_readings WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL
), pickups AS (
    SELECT DISTINCT ON (vehicle_id, trip_id) * FROM readings
    WHERE status = 'on_trip' ORDER BY event_time, event_seq
), dropoffs AS (
    SELECT DISTINCT ON (vehicle_id, trip_id) * FROM readings
    WHERE fare IS NOT NULL ORDER BY event_time DESC, event_seq DESC
), steps AS (
    SELECT vehicle_id, trip_id,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS gap_seconds,
           pow(sin(radians(lat - lag(lat) OVER track) / 2), 2)
               + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
               * pow(sin(radians(lon - lag(lon) OVER track) / 2), 2) AS haversine,
           2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM readings
    WHERE status = 'on_trip' AND on_globe
    WINDOW track AS (PARTITION BY vehicle_id, trip_id ORDER BY event_time, event_seq)
), driven AS (
    SELECT vehicle_id, trip_id, sum(km) AS km FROM steps
    WHERE km <= 150 * gap_seconds / 3600 GROUP BY ALL
)
SELECT vehicle_id, trip_id,
       CASE WHEN d.event_seq IS NOT NULL THEN 'completed'
            WHEN p.event_seq IS NOT NULL THEN 'unpaid'
            ELSE 'cancelled' END AS outcome,
       requested_at,
       p.event_time AS pickup_at, p.lat AS pickup_lat, p.lon AS pickup_lon, p.zone AS pickup_zone,
       d.event_time AS dropoff_at, d.lat AS dropoff_lat, d.lon AS dropoff_lon,
       d.zone AS dropoff_zone,
       coalesce(km, 0) AS distance_km,
       d.amount AS fare
FROM (SELECT vehicle_id, trip_id, min(event_time) AS requested_at FROM readings GROUP BY ALL)
LEFT JOIN pickups p USING (vehicle_id, trip_id)
LEFT JOIN dropoffs d USING (vehicle_id, trip_id)
LEFT JOIN driven USING (vehicle_id, trip_id)
