SELECT component, sent_at AS last_seen, status, records AS records_last, details
FROM heartbeats
QUALIFY row_number() OVER (PARTITION BY component ORDER BY sent_at DESC, beat_id DESC) = 1
