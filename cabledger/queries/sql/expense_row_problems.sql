WITH amounts AS (SELECT *, coalesce(vehicle_id, '') AS name FROM $expense_amounts)
SELECT row_seq, field, report_date, vehicle_id,
       if(number < 0,
          concat(name, ': negative ', field),
          concat(name, ': ', field, ' is not a number (''', raw, ''')')) AS problem
FROM amounts
WHERE number IS NULL OR number < 0
UNION ALL
SELECT row_seq, 'vehicle_id', report_date, vehicle_id, 'duplicate vehicle ' || name
FROM amounts
WHERE field = 'fuel_cost'
QUALIFY row_number() OVER (PARTITION BY report_date, name ORDER BY row_seq) > 1
