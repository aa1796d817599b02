WITH expenses AS $normalize_expenses, profit AS $daily_profitability
SELECT report_date, vehicle_id, 'vehicle_id_null' AS rule FROM expenses WHERE vehicle_id IS NULL
UNION
SELECT event_date, vehicle_id, 'vehicle_id_null' FROM $dated_readings
WHERE vehicle_id IS NULL AND fare IS NOT NULL
UNION
SELECT report_date, vehicle_id, 'duplicate_key' FROM expenses
GROUP BY report_date, vehicle_id HAVING count(vehicle_id) > 1
UNION
SELECT report_date, vehicle_id, 'vehicle_id_too_long' FROM profit WHERE length(vehicle_id) > 10
UNION
SELECT report_date, vehicle_id, 'margin_out_of_range' FROM profit WHERE abs(profit_margin) >= 100
