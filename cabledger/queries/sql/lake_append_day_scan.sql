SELECT event_seq, trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, event_time,
       zone, event_date
FROM $zoned_readings
WHERE event_date = DATE '2026-03-05'
