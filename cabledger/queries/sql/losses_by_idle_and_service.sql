WITH spells AS (
    SELECT timezone('UTC', alert_time)::DATE AS report_date, vehicle_id, count(*) AS found
    FROM $idle_alert_history
    GROUP BY ALL
)
SELECT coalesce(found, 0) AS idle_spells,
       coalesce(service_flag, false) AS serviced,
       count(*) AS vehicle_days,
       count(*) FILTER (is_unprofitable) AS loss_days,
       ((loss_days * 20000 // vehicle_days + 1) // 2 * 0.0001)::DECIMAL(5, 4) AS loss_share,
       sum(profit)::DECIMAL(18, 2) AS profit
FROM $daily_profitability LEFT JOIN spells USING (report_date, vehicle_id)
GROUP BY idle_spells, serviced
