WITH readings AS (SELECT *, timezone('UTC', arrived_at)::DATE AS batch FROM $zoned_readings),
cutoffs AS (
    SELECT batch,
           max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS cutoff
    FROM readings
    GROUP BY batch
), judged AS (
    SELECT *, coalesce(window_start + INTERVAL 1 HOUR <= cutoff, false) AS dropped
    FROM readings JOIN cutoffs USING (batch)
)
SELECT window_start, zone,
       count(*) FILTER (NOT dropped) AS counted_readings,
       count(*) FILTER (dropped) AS dropped_readings,
       coalesce(sum(amount) FILTER (NOT dropped), 0)::DECIMAL(18, 2) AS counted_earnings,
       coalesce(sum(amount) FILTER (dropped), 0)::DECIMAL(18, 2) AS dropped_earnings
FROM judged
GROUP BY ALL
