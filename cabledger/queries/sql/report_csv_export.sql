SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY profit, vehicle_id) AS line_no,
       * EXCLUDE (report_date, computed_at)
FROM stored_profit
