SELECT 'UNPROFITABLE' AS alert_type, 'CRITICAL' AS severity, vehicle_id, main_zone AS zone,
       format('Lost {} LKR on {} ({} trips)', round(-profit)::BIGINT, report_date, trips) AS message,
       to_timestamp(epoch(report_date)) AS sim_time
FROM $daily_profitability ANTI JOIN $stored_loss_alerts USING (report_date, vehicle_id)
WHERE is_unprofitable
