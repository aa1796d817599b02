SELECT component,
       if(is_stale, 'STALE', status) AS status,
       last_seen,
       round(age * 0.000001, 1)::DECIMAL(18, 1) AS seconds_since,
       stale_after_seconds, records_last, details
FROM $heartbeat_ages
