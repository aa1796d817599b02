WITH applied AS (
    SELECT r.*,
           CASE WHEN r.status != 'idle' THEN NULL
                ELSE coalesce(if(s.status = 'idle', s.idle_since, NULL), r.last_event_ts)
           END AS idle_since,
           TIMESTAMPTZ '2026-03-17 00:30:00+00' AS updated_at
    FROM $latest_usable_readings r LEFT JOIN stored_status s USING (vehicle_id)
    WHERE coalesce(r.last_event_ts >= s.last_event_ts, true)
)
SELECT * FROM stored_status ANTI JOIN applied USING (vehicle_id)
UNION ALL BY NAME
SELECT * FROM applied
