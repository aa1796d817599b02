SELECT DISTINCT * EXCLUDE (event_seq, arrived_at) FROM telemetry_readings
