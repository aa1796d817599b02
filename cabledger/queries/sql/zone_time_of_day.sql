WITH hours AS (
    SELECT zone,
           hour(timezone('UTC', event_time))::INTEGER AS hour_of_day,
           count(*) AS readings,
           count(DISTINCT event_date) AS active_days,
           ((count(*) FILTER (status IN ('enroute', 'on_trip')) * 20000
               // nullif(count(*) FILTER (status IN ('idle', 'enroute', 'on_trip')), 0) + 1)
               // 2 * 0.0001)::DECIMAL(5, 4) AS utilization,
           count(fare) AS fares,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings
    FROM $zoned_readings
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY zone ORDER BY earnings DESC, hour_of_day))::INTEGER
              AS hour_rank
FROM hours
