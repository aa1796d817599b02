-- The expense files that are named for a real date.
SELECT *, TRY_CAST(regexp_extract(file_name, '^expenses_(\d{4}-\d\d-\d\d)\.csv\z', 1) AS DATE)
              AS report_date
FROM expense_files
WHERE report_date IS NOT NULL
