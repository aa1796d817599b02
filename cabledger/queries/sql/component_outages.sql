SELECT component,
       sent_at AS silent_from,
       lead(sent_at) OVER (PARTITION BY component ORDER BY sent_at, beat_id) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2026-03-17 00:30:00+00')) - epoch_us(sent_at))
           / 1e6 AS silent_seconds,
       status AS last_status
FROM heartbeats
WHERE sent_at <= TIMESTAMPTZ '2026-03-17 00:30:00+00'
QUALIFY silent_seconds > if(starts_with(component, 'batch'), 3000, 60)
