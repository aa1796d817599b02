WITH problems AS (
    SELECT report_date, count(*) AS found,
           list(problem ORDER BY row_seq, list_position(
               ['vehicle_id', 'fuel_cost', 'maintenance_cost', 'distance_covered'], field)) AS texts
    FROM $expense_row_problems
    GROUP BY ALL
), fleets AS (
    SELECT file_name, count(DISTINCT coalesce(vehicle_id, '')) AS named
    FROM expense_rows
    GROUP BY ALL
)
SELECT report_date,
       problem IS NULL AND found IS NULL AS passed,
       data_rows,
       coalesce(named, 0) AS vehicles,
       coalesce(found, 0) AS row_problems,
       coalesce(problem, array_to_string(texts[:10], '; ')) AS message,
       passed AND data_rows != (SELECT count(*) FROM stored_status) AS count_warning
FROM $expense_file_check
LEFT JOIN problems USING (report_date)
LEFT JOIN fleets USING (file_name)
