WITH late AS (
    SELECT event_date AS report_date, vehicle_id,
           count(*) AS late_fares, sum(amount)::DECIMAL(18, 2) AS late_earnings
    FROM $dated_readings
    WHERE fare IS NOT NULL AND timezone('UTC', arrived_at)::DATE > event_date
    GROUP BY ALL
)
SELECT late.*,
       (profit - late_earnings)::DECIMAL(18, 2) AS profit_at_close,
       profit,
       (profit < 0) != (profit_at_close < 0) AS verdict_changed
FROM late JOIN $daily_profitability USING (report_date, vehicle_id)
