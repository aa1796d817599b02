WITH stored_status AS $latest_usable_readings
SELECT * FROM $fleet_snapshot, (
    SELECT count(*) AS fresh_zones,
           coalesce(sum(earnings), 0)::DECIMAL(18, 2) AS total_earnings_latest_hour
    FROM $latest_zone_windows
)
