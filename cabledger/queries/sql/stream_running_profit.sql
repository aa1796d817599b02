WITH costs AS (
    SELECT report_date + 1 AS event_date, vehicle_id,
           (coalesce(fuel_cost, 0) + coalesce(maintenance_cost, 0))::DECIMAL(18, 2) AS yesterday_cost
    FROM $first_expenses
), fares AS (
    SELECT *, sum(amount) OVER (PARTITION BY event_date, vehicle_id ORDER BY arrived_at, event_seq
                                ROWS UNBOUNDED PRECEDING) AS so_far
    FROM $dated_readings
    WHERE vehicle_id IS NOT NULL AND fare IS NOT NULL
)
SELECT event_date AS report_date, vehicle_id,
       sum(amount)::DECIMAL(18, 2) AS earnings,
       yesterday_cost,
       (earnings - yesterday_cost)::DECIMAL(18, 2) AS running_profit,
       min(arrived_at) FILTER (so_far >= yesterday_cost) AS break_even_at
FROM fares LEFT JOIN costs USING (event_date, vehicle_id)
GROUP BY event_date, vehicle_id, yesterday_cost
