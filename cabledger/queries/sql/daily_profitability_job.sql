SELECT * EXCLUDE (alerts), coalesce(alerts, is_unprofitable::BIGINT) AS loss_alerts
FROM $recomputed_profit LEFT JOIN $stored_loss_alerts USING (report_date, vehicle_id)
WHERE report_date = DATE '2026-03-03'
