SELECT * EXCLUDE (row_seq) REPLACE (nullif(vehicle_id, '') AS vehicle_id)
FROM $normalize_expenses
WHERE report_date IN (SELECT report_date FROM $daily_files WHERE header_line IS NOT NULL)
