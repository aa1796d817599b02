-- The readings that change their vehicle's status row when taken in arrival order. A spell is
-- numbered by the moving readings before it, and `idle_since` is the row's value afterwards.
WITH applied AS (
    SELECT r.*, if(s.status = 'idle', s.idle_since, NULL) AS stored_since
    FROM (SELECT DISTINCT * FROM $zoned_readings WHERE usable) r
    LEFT JOIN stored_status s USING (vehicle_id)
    WHERE coalesce(event_time >= last_event_ts, true)
    QUALIFY event_time = max(event_time) OVER (PARTITION BY vehicle_id ORDER BY arrived_at, event_seq)
), numbered AS (
    SELECT *, count(*) FILTER (status != 'idle')
                  OVER (PARTITION BY vehicle_id ORDER BY arrived_at, event_seq) AS spell
    FROM applied
)
SELECT *,
       CASE WHEN status = 'idle' THEN coalesce(
           if(spell = 0, stored_since, NULL),
           min(event_time) FILTER (status = 'idle') OVER (PARTITION BY vehicle_id, spell)
       ) END AS idle_since,
       spell < max(spell) OVER (PARTITION BY vehicle_id) AS ended
FROM numbered
