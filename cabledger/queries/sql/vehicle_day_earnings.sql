SELECT event_date AS report_date, vehicle_id,
       count(DISTINCT trip_id) AS trips,
       sum(amount)::DECIMAL(18, 2) AS earnings
FROM $dated_readings
WHERE fare IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY ALL
