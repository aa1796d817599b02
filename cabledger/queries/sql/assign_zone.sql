SELECT event_seq, lat, lon, zone FROM $zoned_readings
