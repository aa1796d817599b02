SELECT row_seq, report_date, vehicle_id,
       max(amount) FILTER (field = 'fuel_cost') AS fuel_cost,
       max(amount) FILTER (field = 'maintenance_cost') AS maintenance_cost,
       max(amount) FILTER (field = 'distance_covered') AS distance_covered,
       lower(service_flag) = 'true' AS service_flag
FROM (SELECT *, round(number, 2)::DECIMAL(18, 2) AS amount FROM $expense_amounts)
GROUP BY ALL
