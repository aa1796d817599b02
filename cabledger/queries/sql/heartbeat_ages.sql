-- Each component's newest beat with its age in microseconds and its allowance in seconds.
SELECT *,
       epoch_us(TIMESTAMPTZ '2026-03-17 00:30:00+00') - epoch_us(last_seen) AS age,
       if(starts_with(component, 'batch'), 3000, 60) AS stale_after_seconds,
       age > stale_after_seconds::BIGINT * 1000000 AS is_stale
FROM $upsert_heartbeats
