SELECT if(bool_and(NOT is_stale AND beats.status = 'OK'), 'healthy', 'degraded') AS status,
       TIMESTAMPTZ '2026-03-17 00:30:00+00' AS checked_at,
       count(*) AS components,
       count(*) FILTER (is_stale) AS stale,
       count(*) FILTER (NOT is_stale AND beats.status != 'OK') AS failing
FROM $heartbeat_ages beats
