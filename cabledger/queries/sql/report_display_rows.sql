SELECT report_date, vehicle_id, trips,
       format('{:,.2f}', earnings::DOUBLE) AS earnings_text,
       format('{:,.2f}', total_cost::DOUBLE) AS cost_text,
       format('{:,.2f}', profit::DOUBLE) AS profit_text,
       coalesce(if(profit_margin < 0, '-', '') || round(abs(profit_margin) * 100, 1) || '%', '-')
           AS margin_text,
       if(is_unprofitable, 'loss', '') AS row_class
FROM stored_profit
