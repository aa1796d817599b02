SELECT report_date,
       count(*) AS data_rows,
       count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(fuel_cost), 0)::DECIMAL(18, 2) AS fuel_cost,
       coalesce(sum(maintenance_cost), 0)::DECIMAL(18, 2) AS maintenance_cost
FROM $expense_csv_scan
GROUP BY ALL
