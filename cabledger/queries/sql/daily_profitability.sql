-- DuckDB divides decimals as doubles, so ratios are worked out in integers throughout.
WITH joined AS (
    SELECT report_date, vehicle_id, zone AS main_zone,
           coalesce(trips, 0) AS trips,
           coalesce(earnings, 0) AS earnings,
           distance_covered,
           coalesce(fuel_cost, 0) AS fuel_cost,
           coalesce(maintenance_cost, 0) AS maintenance_cost,
           service_flag
    FROM $first_expenses
    FULL JOIN $vehicle_day_earnings USING (report_date, vehicle_id)
    LEFT JOIN (SELECT * FROM $vehicle_zone_activity WHERE is_main) USING (report_date, vehicle_id)
)
SELECT * EXCLUDE (service_flag),
       (fuel_cost + maintenance_cost)::DECIMAL(18, 2) AS total_cost,
       (earnings - total_cost)::DECIMAL(18, 2) AS profit,
       CASE WHEN earnings > 0 THEN sign(profit) * 0.0001 * (
           ((abs(profit) * 100)::HUGEINT * 20000 // (earnings * 100)::HUGEINT + 1) // 2
       )::DECIMAL(30, 0) END::DECIMAL(22, 4) AS profit_margin,
       service_flag,
       profit < 0 AS is_unprofitable
FROM joined
