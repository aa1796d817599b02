SELECT pickup_zone, dropoff_zone,
       count(*) AS trips,
       sum(fare)::DECIMAL(18, 2) AS earnings,
       median((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1e6) AS median_seconds
FROM $trip_summaries
WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL
GROUP BY ALL
