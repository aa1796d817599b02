WITH latest AS (
    SELECT earnings FROM stored_zone_metrics
    QUALIFY window_start = max(window_start) OVER (PARTITION BY zone)
        AND window_start >= max(window_start) OVER () - INTERVAL 2 HOUR
)
SELECT * FROM $fleet_snapshot, (
    SELECT count(*) AS fresh_zones,
           coalesce(sum(earnings), 0)::DECIMAL(18, 2) AS total_earnings_latest_hour
    FROM latest
)
