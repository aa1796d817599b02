WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 60 MINUTE AS after_break
    FROM (SELECT DISTINCT * FROM $dated_readings WHERE driver_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY event_time, event_seq)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY driver_id ORDER BY event_time) AS shift
    FROM paused
)
SELECT driver_id,
       min(event_time) AS shift_start,
       max(event_time) AS shift_end,
       count(*) AS readings,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT trip_id) FILTER (fare IS NOT NULL) AS trips,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS earnings
FROM numbered
GROUP BY driver_id, shift
