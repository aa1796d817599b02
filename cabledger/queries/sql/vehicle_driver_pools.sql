WITH RECURSIVE links AS (
    SELECT DISTINCT vehicle_id, driver_id FROM telemetry_readings
    WHERE vehicle_id != '' AND driver_id != ''
), reached(vehicle_id, other) AS (
    SELECT vehicle_id, vehicle_id FROM links
    UNION
    SELECT reached.vehicle_id, b.vehicle_id
    FROM reached JOIN links a ON a.vehicle_id = other JOIN links b ON b.driver_id = a.driver_id
), members AS (
    SELECT vehicle_id, min(other) AS pool_id FROM reached GROUP BY ALL
), pools AS (
    SELECT pool_id,
           count(DISTINCT vehicle_id) AS pool_vehicles,
           count(DISTINCT nullif(driver_id, '')) AS pool_drivers,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS pool_earnings
    FROM members JOIN $dated_readings USING (vehicle_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN pools USING (pool_id)
