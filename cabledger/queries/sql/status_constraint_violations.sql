SELECT DISTINCT * FROM (
    SELECT event_seq,
           unnest([
               if(vehicle_id IS NULL, 'vehicle_id_null', NULL),
               if(length(vehicle_id) > 10, 'vehicle_id_too_long', NULL),
               if(length(driver_id) > 10, 'driver_id_too_long', NULL),
               if(status NOT IN ('idle', 'enroute', 'on_trip'), 'status_unknown', NULL),
               if(abs(lat) >= 1000, 'lat_out_of_range', NULL),
               if(abs(lon) >= 1000, 'lon_out_of_range', NULL)
           ]) AS rule,
           vehicle_id
    FROM telemetry_readings
)
WHERE rule IS NOT NULL
