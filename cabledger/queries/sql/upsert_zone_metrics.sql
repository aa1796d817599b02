WITH fresh AS (
    SELECT *, TIMESTAMPTZ '2026-03-17 00:30:00+00' AS updated_at FROM $zone_window_metrics
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM stored_zone_metrics ANTI JOIN fresh USING (window_start, zone)
