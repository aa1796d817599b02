SELECT row_number() OVER (ORDER BY profit, vehicle_id) AS position,
       * EXCLUDE (report_date),
       (sum(earnings) OVER ())::DECIMAL(18, 2) AS fleet_earnings,
       (sum(total_cost) OVER ())::DECIMAL(18, 2) AS fleet_cost,
       (sum(profit) OVER ())::DECIMAL(18, 2) AS fleet_profit,
       count(*) FILTER (is_unprofitable) OVER () AS unprofitable_count
FROM stored_profit
WHERE report_date = DATE '2026-02-15'
