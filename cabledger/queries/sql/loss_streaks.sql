WITH losses AS (
    SELECT *, report_date
              - (row_number() OVER (PARTITION BY vehicle_id ORDER BY report_date))::INTEGER AS streak
    FROM stored_profit
    WHERE is_unprofitable
), streaks AS (
    SELECT vehicle_id, min(report_date) AS first_date, max(report_date) AS last_date,
           count(*) AS loss_days, sum(profit)::DECIMAL(18, 2) AS profit, sum(trips)::BIGINT AS trips
    FROM losses
    GROUP BY vehicle_id, streak
)
SELECT *, NOT EXISTS (SELECT 1 FROM stored_profit later
                      WHERE later.vehicle_id = streaks.vehicle_id AND later.report_date > last_date)
              AS ongoing
FROM streaks
WHERE loss_days >= 3
