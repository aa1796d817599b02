SELECT *,
       row_number() OVER (PARTITION BY report_date, vehicle_id ORDER BY readings DESC, zone) = 1
           AS is_main
FROM (
    SELECT event_date AS report_date, vehicle_id, zone, count(*) AS readings
    FROM $zoned_readings
    WHERE vehicle_id IS NOT NULL
    GROUP BY ALL
)
