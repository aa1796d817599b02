SELECT * EXCLUDE (updated_at),
       round((epoch_us(last_event_ts) - epoch_us(idle_since)) / 6e7)::BIGINT AS idle_minutes
FROM stored_status
ORDER BY vehicle_id
