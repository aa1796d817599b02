SELECT report_date, vehicle_id,
       CASE WHEN s.profit IS NULL THEN 'added'
            WHEN f.profit IS NULL THEN 'orphaned'
            ELSE 'restated' END AS change,
       s.profit AS stored_profit,
       f.profit AS fresh_profit,
       s.is_unprofitable != f.is_unprofitable AS verdict_changed
FROM stored_profit s FULL JOIN $daily_profitability f USING (report_date, vehicle_id)
WHERE report_date IN (SELECT report_date FROM $daily_files)
  AND (s.trips, s.earnings, s.distance_covered, s.fuel_cost, s.maintenance_cost, s.total_cost,
       s.profit, s.profit_margin, s.service_flag, s.is_unprofitable)
      IS DISTINCT FROM
      (f.trips, f.earnings, f.distance_covered, f.fuel_cost, f.maintenance_cost, f.total_cost,
       f.profit, f.profit_margin, coalesce(f.service_flag, false), f.is_unprofitable)
