SELECT report_date,
       coalesce(main_zone, '(none)') AS main_zone,
       count(*) AS vehicles,
       count(*) FILTER (is_unprofitable) AS unprofitable,
       count(*) FILTER (is_unprofitable AND service_flag) AS serviced_losses,
       sum(trips)::BIGINT AS trips,
       sum(earnings)::DECIMAL(18, 2) AS earnings,
       sum(total_cost)::DECIMAL(18, 2) AS total_cost,
       sum(profit)::DECIMAL(18, 2) AS profit,
       first(vehicle_id ORDER BY p.profit, vehicle_id) AS worst_vehicle_id
FROM $daily_profitability p
GROUP BY ALL
