-- The first typed expense row of each vehicle and day.
SELECT * FROM $normalize_expenses
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_date, vehicle_id ORDER BY row_seq) = 1
