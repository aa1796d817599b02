-- Every reading with its UTC date and hour, and its fare as money.
SELECT *,
       timezone('UTC', event_time)::DATE AS event_date,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       if(abs(fare) >= 1e12, 0, fare)::DECIMAL(18, 2) AS amount,
       vehicle_id IS NOT NULL AND status IN ('idle', 'enroute', 'on_trip') AS usable,
       abs(lat) <= 90 AND abs(lon) <= 180 AS on_globe
FROM telemetry_readings
