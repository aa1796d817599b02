-- The profit table as it would be with every day recomputed.
WITH fresh AS (
    SELECT * EXCLUDE (main_zone) REPLACE (coalesce(service_flag, false) AS service_flag),
           TIMESTAMPTZ '2026-03-17 00:30:00+00' AS computed_at
    FROM $daily_profitability
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM stored_profit ANTI JOIN fresh USING (report_date, vehicle_id)
