WITH days AS (
    SELECT * FROM (SELECT DATE '2026-03-01' + range::INTEGER AS report_date FROM range(16))
    LEFT JOIN (SELECT report_date, passed, message FROM $expense_gate) USING (report_date)
), published AS (
    SELECT * FROM $recomputed_profit SEMI JOIN (FROM days WHERE passed) USING (report_date)
    UNION ALL BY NAME
    SELECT * FROM stored_profit ANTI JOIN (FROM days WHERE passed) USING (report_date)
)
SELECT report_date,
       CASE WHEN passed IS NULL THEN 'skipped'
            WHEN NOT passed THEN 'rejected'
            WHEN count(vehicle_id) = 0 THEN 'no_results'
            ELSE 'reconciled' END AS outcome,
       message AS reason,
       count(vehicle_id) AS vehicles,
       coalesce(sum(profit), 0)::DECIMAL(18, 2) AS fleet_profit,
       count(*) FILTER (is_unprofitable) AS unprofitable,
       count(*) FILTER (passed AND is_unprofitable AND alerts IS NULL) AS new_alerts
FROM days
LEFT JOIN published USING (report_date)
LEFT JOIN $stored_loss_alerts USING (report_date, vehicle_id)
GROUP BY report_date, passed, message
