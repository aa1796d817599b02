WITH tracked AS (
    SELECT event_date AS report_date, vehicle_id, sum(distance_km) AS km
    FROM $vehicle_steps
    WHERE distance_km <= 150 * gap_seconds / 3600
    GROUP BY ALL
)
SELECT report_date, vehicle_id,
       distance_covered AS reported_km,
       coalesce(km, 0) AS tracked_km,
       distance_covered / nullif(km, 0) AS reported_ratio
FROM $first_expenses LEFT JOIN tracked USING (report_date, vehicle_id)
