SELECT report_date,
       count(vehicle_id) AS vehicles,
       coalesce(sum(profit), 0)::DECIMAL(18, 2) AS fleet_profit,
       count(*) FILTER (is_unprofitable) AS unprofitable,
       vehicles > 0 AS passed
FROM (SELECT DATE '2026-02-01' + range::INTEGER AS report_date FROM range(33))
LEFT JOIN stored_profit USING (report_date)
GROUP BY report_date
