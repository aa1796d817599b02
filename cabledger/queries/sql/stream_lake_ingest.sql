SELECT r.*,
       coalesce((SELECT arg_min(zone, priority) FROM zones z
                 WHERE r.lat BETWEEN z.lat_min AND z.lat_max
                   AND r.lon BETWEEN z.lon_min AND z.lon_max), 'Unknown') AS zone,
       timezone('UTC', event_time)::DATE AS event_date
FROM $parse_telemetry r
