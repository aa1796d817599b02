SELECT (row_number() OVER (ORDER BY alert_id DESC))::INTEGER AS position, *
FROM stored_alerts
WHERE NOT resolved
QUALIFY position <= 50
