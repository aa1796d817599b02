SELECT row_number() OVER (ORDER BY profit, vehicle_id) AS position,
       vehicle_id, trips, earnings, total_cost, profit, profit_margin, service_flag
FROM stored_profit
WHERE report_date = DATE '2026-02-15' AND is_unprofitable
