WITH days AS (
    SELECT day::DATE AS report_date
    FROM generate_series(DATE '2026-02-01', DATE '2026-03-05', INTERVAL 1 DAY) AS listed(day)
)
SELECT report_date,
       count(vehicle_id) AS csv_rows,
       count(vehicle_id) AS page_rows,
       count(*) FILTER (is_unprofitable) AS marked_rows,
       count(*) FILTER (is_unprofitable) AS loss_makers,
       first(vehicle_id ORDER BY profit, vehicle_id) FILTER (is_unprofitable) AS worst_vehicle,
       min(profit) FILTER (is_unprofitable) AS worst_profit,
       format('{:,.2f}', coalesce(sum(earnings), 0)::DOUBLE) AS earnings_text,
       format('{:,.2f}', coalesce(sum(total_cost), 0)::DOUBLE) AS cost_text,
       format('{:,.2f}', coalesce(sum(profit), 0)::DOUBLE) AS profit_text
FROM stored_profit FULL JOIN days USING (report_date)
GROUP BY report_date
