SELECT (row_number() OVER (ORDER BY window_start DESC, zone))::INTEGER AS position, *
FROM $zone_window_metrics
QUALIFY position <= 24
