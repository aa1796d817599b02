-- How many loss alerts the stored log has for each vehicle and day.
SELECT timezone('UTC', sim_time)::DATE AS report_date, vehicle_id, count(*) AS alerts
FROM stored_alerts
WHERE alert_type = 'UNPROFITABLE' AND epoch_us(sim_time) % 86400000000 = 0
GROUP BY ALL
