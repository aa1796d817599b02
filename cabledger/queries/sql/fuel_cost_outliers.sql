WITH bills AS (
    SELECT report_date, vehicle_id, fuel_cost, distance_covered,
           (sign(fuel_cost) * 0.0001 * (
               ((abs(fuel_cost) * 100)::HUGEINT * 20000 // (distance_covered * 100)::HUGEINT + 1)
               // 2
           )::DECIMAL(30, 0))::DECIMAL(22, 4) AS cost_per_km
    FROM stored_profit
    WHERE distance_covered > 0
)
SELECT *, quantile_disc(cost_per_km, 0.5) OVER (PARTITION BY report_date) AS day_median
FROM bills
QUALIFY cost_per_km > 1.5 * day_median
