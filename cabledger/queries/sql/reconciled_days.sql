SELECT report_date,
       count(*) AS vehicles,
       sum(earnings)::DECIMAL(18, 2) AS fleet_earnings,
       sum(total_cost)::DECIMAL(18, 2) AS fleet_cost,
       sum(profit)::DECIMAL(18, 2) AS fleet_profit,
       count(*) FILTER (is_unprofitable) AS unprofitable
FROM stored_profit
GROUP BY ALL
ORDER BY report_date DESC
