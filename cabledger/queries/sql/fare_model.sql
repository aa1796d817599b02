WITH examples AS (
    SELECT *, dropoff_at < TIMESTAMPTZ '2026-03-11 00:00:00+00' AS is_training
    FROM $trip_summaries
    WHERE fare > 0 AND distance_km > 0
), tariff AS (
    SELECT regr_intercept(fare, distance_km) AS base_fare, regr_slope(fare, distance_km) AS per_km
    FROM examples
    WHERE is_training
    HAVING count(DISTINCT distance_km) > 1
)
SELECT vehicle_id, trip_id, distance_km, fare, base_fare, per_km,
       base_fare + per_km * distance_km AS predicted_fare,
       fare > 2 * predicted_fare AS overcharged
FROM examples LEFT JOIN tariff ON true
WHERE NOT is_training
