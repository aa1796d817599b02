WITH billed AS (
    SELECT report_date, vehicle_id,
           ((coalesce(fuel_cost, 0) + coalesce(maintenance_cost, 0)) * 100)::HUGEINT AS cents
    FROM $first_expenses SEMI JOIN $vehicle_day_earnings USING (report_date, vehicle_id)
), unbilled AS (
    SELECT * FROM $vehicle_day_earnings ANTI JOIN billed USING (report_date, vehicle_id)
)
SELECT u.report_date, u.vehicle_id, trips, earnings,
       (sign(sum(cents)) * ((abs(sum(cents)) * 2 // count(cents) + 1) // 2)::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS usual_cost,
       (earnings - usual_cost)::DECIMAL(18, 2) AS likely_profit
FROM unbilled u
LEFT JOIN billed b
    ON b.vehicle_id = u.vehicle_id AND u.report_date - b.report_date BETWEEN 1 AND 28
GROUP BY u.report_date, u.vehicle_id, trips, earnings
