-- Each real position of a vehicle with the time and distance since the one before.
SELECT event_seq, vehicle_id, event_time, event_date,
       lag(event_seq) OVER track AS previous_seq,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS gap_seconds,
       pow(sin(radians(lat - lag(lat) OVER track) / 2), 2)
           + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
           * pow(sin(radians(lon - lag(lon) OVER track) / 2), 2) AS haversine,
       2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km
FROM (SELECT DISTINCT * FROM $dated_readings WHERE vehicle_id IS NOT NULL AND on_globe)
WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, event_seq)
