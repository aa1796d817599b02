SELECT vehicle_id, trip_id,
       count(*) AS fare_rows,
       count(DISTINCT event_seq) AS messages,
       first(amount ORDER BY event_time, event_seq) AS first_fare,
       sum(amount)::DECIMAL(18, 2) AS counted_total,
       (counted_total - first_fare)::DECIMAL(18, 2) AS excess
FROM $dated_readings
WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND fare IS NOT NULL
GROUP BY vehicle_id, trip_id
HAVING count(*) > 1
