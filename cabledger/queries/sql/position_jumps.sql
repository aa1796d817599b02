SELECT event_seq, previous_seq, vehicle_id, event_time, gap_seconds, distance_km
FROM $vehicle_steps
WHERE distance_km > 150 * gap_seconds / 3600
