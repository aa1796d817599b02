WITH readings AS $assign_zone,
distances AS (
    SELECT lat, lon, zones.zone, priority,
           sqrt(pow(lat - (lat_min + lat_max) / 2, 2) + pow(lon - (lon_min + lon_max) / 2, 2)) AS away
    FROM (SELECT DISTINCT lat, lon FROM readings WHERE zone = 'Unknown'), zones
    QUALIFY away <= min(away) OVER (PARTITION BY lat, lon) + 1e-9
), closest AS (
    SELECT lat, lon, arg_min(zone, priority) AS adopted FROM distances GROUP BY ALL
)
SELECT event_seq, lat, lon, coalesce(adopted, zone) AS zone, readings.zone != 'Unknown' AS inside
FROM readings LEFT JOIN closest USING (lat, lon)
