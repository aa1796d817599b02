SELECT * FROM $recomputed_profit SEMI JOIN $daily_files USING (report_date)
UNION ALL BY NAME
SELECT * FROM stored_profit ANTI JOIN $daily_files USING (report_date)
