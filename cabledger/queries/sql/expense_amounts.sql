-- One row per amount of a daily file, with its text and, if that is a number, its value.
WITH fields AS (
    SELECT row_seq, vehicle_id, service_flag,
           TRY_CAST(regexp_extract(file_name, '^expenses_(\d{4}-\d\d-\d\d)\.csv\z', 1) AS DATE)
               AS report_date,
           unnest(['fuel_cost', 'maintenance_cost', 'distance_covered']) AS field,
           unnest([fuel_cost, maintenance_cost, distance_covered]) AS raw
    FROM expense_rows
)
SELECT *,
       CASE WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND abs(TRY_CAST(raw AS DECIMAL(38, 20))) < 1000000000000
            THEN TRY_CAST(raw AS DECIMAL(38, 20)) END AS number
FROM fields
WHERE report_date IS NOT NULL
