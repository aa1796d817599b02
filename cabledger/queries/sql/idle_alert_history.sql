WITH ended AS (
    SELECT *,
           first(if(status != 'idle', event_seq, NULL) IGNORE NULLS) OVER ahead AS end_seq,
           min(if(status != 'idle', event_time, NULL)) OVER ahead AS resolved_at
    FROM $zoned_readings
    WHERE usable
    WINDOW ahead AS (PARTITION BY vehicle_id ORDER BY event_time, event_seq
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), spells AS (
    SELECT *, min(event_time) OVER (PARTITION BY vehicle_id, end_seq) AS idle_since
    FROM ended
    WHERE status = 'idle'
)
SELECT vehicle_id, idle_since,
       min(event_time) AS alert_time,
       first(zone ORDER BY event_time, event_seq) AS zone,
       round((epoch_us(alert_time) - epoch_us(idle_since)) / 6e7)::BIGINT AS idle_minutes,
       max(event_time) AS last_idle_at,
       resolved_at,
       resolved_at IS NOT NULL AS resolved
FROM spells
WHERE event_time >= idle_since + INTERVAL 60 MINUTE
GROUP BY vehicle_id, idle_since, resolved_at
