SELECT report_date, file_name,
       count(row_seq) AS data_rows,
       CASE WHEN data_rows = 0 OR header_line IS NULL THEN 'empty'
            WHEN header_line != 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag'
            THEN 'unexpected columns' END AS problem
FROM $daily_files LEFT JOIN expense_rows USING (file_name)
GROUP BY report_date, file_name, header_line
