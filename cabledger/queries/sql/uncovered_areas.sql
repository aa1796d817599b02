SELECT floor(lat * 100)::INTEGER AS cell_lat,
       floor(lon * 100)::INTEGER AS cell_lon,
       count(*) AS readings,
       count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings
FROM $zoned_readings
WHERE on_globe AND zone = 'Unknown'
GROUP BY ALL
